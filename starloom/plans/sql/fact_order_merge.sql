SELECT order_id, date_key, customer_id, product_id, seller_id,
       price, freight_value, item_revenue, total_payment_value, review_score
FROM (
    SELECT * FROM sales WHERE order_id NOT IN (SELECT order_id FROM messages WHERE order_id <> '')
    UNION ALL
    SELECT * FROM messages WHERE order_id <> '' QUALIFY sent_at = max(sent_at) OVER (PARTITION BY order_id)
)
WHERE is_sale
