SELECT order_id, count(*) AS row_count,
       concat_ws(',', if(count(DISTINCT [stamp]) > 1, 'order_purchase_timestamp', NULL),
                      if(count(DISTINCT [customer_unique_id]) > 1, 'customer_unique_id', NULL),
                      if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
                      if(count(DISTINCT [total_payment_value]) > 1, 'total_payment_value', NULL),
                      if(count(DISTINCT [review_score]) > 1, 'review_score', NULL)) AS conflicts
FROM raw
WHERE order_id <> ''
GROUP BY order_id
HAVING conflicts <> ''
