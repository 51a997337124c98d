SELECT ['both', 'category', 'state', 'total'][grouping(category, c.customer_state) + 1] AS grain,
       category, c.customer_state, count(*) AS items, count(DISTINCT customer_id) AS customers,
       coalesce(sum(item_revenue), 0) AS revenue
FROM sales
JOIN categories USING (product_id)
JOIN dim_customer c USING (customer_id)
GROUP BY CUBE (category, c.customer_state)
