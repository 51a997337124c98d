SELECT order_id, strftime(sale_date, '%Y-%m-%d') AS full_date,
       customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       product_id, p.product_category_name, p.product_category_name_eng,
       seller_id, s.seller_city, s.seller_state,
       price, freight_value, item_revenue, total_payment_value, review_score
FROM sales
JOIN dim_customer c USING (customer_id)
JOIN dim_product p USING (product_id)
JOIN dim_seller s USING (seller_id)
