SELECT s.seller_state, c.customer_state, count(*) AS items, coalesce(sum(item_revenue), 0) AS revenue,
       avg(freight_value) AS mean_freight, count(*) / sum(count(*)) OVER (PARTITION BY s.seller_state) AS item_share
FROM sales
JOIN dim_seller s USING (seller_id)
JOIN dim_customer c USING (customer_id)
GROUP BY s.seller_state, c.customer_state
