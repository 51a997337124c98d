WITH purchases AS (
    SELECT customer_unique_id, order_id, sale_time,
           sale_time > lag(sale_time) OVER (PARTITION BY customer_unique_id ORDER BY sale_time) + INTERVAL 1800 SECOND
               AS after_pause
    FROM messages
    WHERE customer_unique_id <> '' AND order_id <> '' AND sale_time IS NOT NULL
)
SELECT customer_unique_id, min(sale_time) AS session_start, max(sale_time) AS session_end,
       count(DISTINCT order_id) AS orders
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_unique_id ORDER BY sale_time) AS pauses
    FROM purchases
)
GROUP BY customer_unique_id, pauses
