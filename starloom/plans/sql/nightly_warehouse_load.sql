SELECT date_key,
       (dense_rank() OVER (ORDER BY nullif(customer_id, '')))::INTEGER AS customer_key,
       (dense_rank() OVER (ORDER BY nullif(product_id, '')))::INTEGER AS product_key,
       (dense_rank() OVER (ORDER BY nullif(seller_id, '')))::INTEGER AS seller_key,
       order_id, price, freight_value, item_revenue, total_payment_value, review_score
FROM item_rows
WHERE source = 'lenient'
QUALIFY is_sale
