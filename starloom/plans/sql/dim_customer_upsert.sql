WITH merged AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_unique_id, customer_city, customer_state, cust_lat, cust_lng
    FROM item_rows
    WHERE source IN ('raw', 'feed') AND customer_id <> ''
    ORDER BY stamp DESC NULLS LAST, customer_unique_id, customer_city, customer_state, cust_lat, cust_lng
)
SELECT (row_number() OVER (ORDER BY old.customer_key NULLS LAST, m.customer_id))::INTEGER AS customer_key, m.*,
       CASE WHEN old.customer_key IS NULL THEN 'inserted'
            WHEN (m.customer_unique_id, m.customer_city, m.customer_state, m.cust_lat, m.cust_lng) IS DISTINCT FROM
                 (old.customer_unique_id, old.customer_city, old.customer_state, old.cust_lat, old.cust_lng)
            THEN 'updated'
            ELSE 'unchanged' END AS status
FROM merged m
LEFT JOIN dim_customer old USING (customer_id)
