WITH seen AS (
    SELECT DISTINCT ON (seller_id, sale_time) seller_id, sale_time, seller_city, seller_state, seller_lat, seller_lng,
           (seller_city, seller_state, seller_lat, seller_lng) AS address
    FROM raw
    WHERE seller_id <> '' AND sale_time IS NOT NULL
    ORDER BY seller_city, seller_state, seller_lat, seller_lng
),
moves AS (
    SELECT * FROM seen QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY seller_id ORDER BY sale_time)
)
SELECT seller_id, (row_number() OVER timeline)::INTEGER AS version_no,
       seller_city, seller_state, seller_lat, seller_lng,
       sale_time AS valid_from, lead(sale_time) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW timeline AS (PARTITION BY seller_id ORDER BY sale_time)
