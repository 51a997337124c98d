SELECT customer_unique_id, order_id, order_date, (row_number() OVER history)::INTEGER AS order_no,
       (order_date - lag(order_date) OVER history)::INTEGER AS days_since_previous,
       (order_date - first(order_date) OVER history)::INTEGER AS days_since_first
FROM (
    SELECT customer_unique_id, order_id, min(sale_date) AS order_date, min(stamp) AS placed
    FROM buyer_sales
    WHERE order_id <> ''
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY placed, order_id)
