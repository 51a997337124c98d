WITH reviews AS (
    SELECT seller_id, count(score) AS reviewed, avg(score) AS mean_score, avg((score <= 2)::INTEGER) AS low_share
    FROM (SELECT seller_id, min(review_score) AS score FROM order_sales GROUP BY seller_id, order_id)
    GROUP BY seller_id
)
SELECT seller_id, count(*) AS items, count(DISTINCT nullif(order_id, '')) AS orders,
       count(DISTINCT product_id) AS products, count(DISTINCT nullif(customer_unique_id, '')) AS buyers,
       coalesce(sum(item_revenue), 0) AS revenue, coalesce(reviewed, 0) AS reviewed_orders, mean_score, low_share,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM sales
LEFT JOIN reviews USING (seller_id)
GROUP BY ALL
