WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders, count(DISTINCT order_id) OVER () AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM order_sales)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_orders,
       a.orders AS a_orders, b.orders AS b_orders, count(*) / a.orders AS confidence_ab,
       count(*) / b.orders AS confidence_ba, count(*) * a.baskets / (a.orders * b.orders) AS lift
FROM items a
JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders, a.baskets
HAVING count(*) >= 2
