SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue_cents DESC, product_id))::INTEGER AS place,
       product_id, items, revenue_cents
FROM (SELECT product_id, count(*) AS items, coalesce(sum(cents), 0)::BIGINT AS revenue_cents FROM sales GROUP BY ALL)
JOIN categories USING (product_id)
QUALIFY place <= 10
