SELECT order_id, date_key, customer_key, customer_id, product_key, product_id, seller_key, seller_id, item_revenue
FROM sales
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
JOIN dim_seller USING (seller_id)
