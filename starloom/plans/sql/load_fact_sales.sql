SELECT date_key, customer_key, product_key, seller_key,
       order_id, price, freight_value, item_revenue, total_payment_value, review_score
FROM sales
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
JOIN dim_seller USING (seller_id)
