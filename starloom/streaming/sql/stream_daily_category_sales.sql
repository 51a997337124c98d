SELECT sale_date, category, count(*) AS items, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM (FROM messages WHERE order_id <> '' QUALIFY sent_at = max(sent_at) OVER (PARTITION BY order_id))
LEFT JOIN categories USING (product_id)
WHERE is_sale AND sale_date IS NOT NULL
GROUP BY sale_date, category
