WITH versions AS (
    SELECT 'dim_customer' AS dimension, customer_id AS natural_id, stamp, sale_date,
           [customer_unique_id, customer_city, customer_state] AS texts, [cust_lat, cust_lng] AS numbers
    FROM raw
    UNION ALL
    SELECT 'dim_product', product_id, stamp, sale_date, [product_category_name, product_category_name_eng], [] FROM raw
    UNION ALL
    SELECT 'dim_seller', seller_id, stamp, sale_date, [seller_city, seller_state], [seller_lat, seller_lng] FROM raw
),
latest AS (
    SELECT *, sale_date IS NULL AND count(sale_date) OVER member > 0 AS hides
    FROM versions
    WHERE natural_id <> ''
    WINDOW member AS (PARTITION BY dimension, natural_id)
    QUALIFY stamp IS NOT DISTINCT FROM max(stamp) OVER member
)
SELECT dimension, natural_id, stamp AS latest_timestamp, count(DISTINCT (texts, numbers)) AS tied_versions,
       hides AS hides_dated_row
FROM latest
GROUP BY dimension, natural_id, stamp, hides
HAVING tied_versions > 1 OR hides
