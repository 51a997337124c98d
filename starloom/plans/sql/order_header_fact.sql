SELECT order_id, min(date_key) AS date_key, min(customer_id) AS customer_id, count(*) AS items,
       count(DISTINCT product_id) AS products, count(DISTINCT seller_id) AS sellers,
       sum(price) AS price_total, sum(freight_value) AS freight_total, sum(item_revenue) AS revenue,
       max(total_payment_value) AS payment, avg(review_score) AS review_score
FROM order_sales
GROUP BY order_id
