SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY natural_id))::INTEGER AS member_key,
       natural_id, stamp AS order_purchase_timestamp, order_id
FROM (
    (SELECT DISTINCT ON (customer_id) 'dim_customer' AS dimension, customer_id AS natural_id, stamp, order_id FROM raw
     ORDER BY stamp DESC NULLS LAST, customer_unique_id, customer_city, customer_state, cust_lat, cust_lng, order_id)
    UNION ALL
    (SELECT DISTINCT ON (product_id) 'dim_product', product_id, stamp, order_id FROM raw
     ORDER BY stamp DESC NULLS LAST, product_category_name, product_category_name_eng, order_id)
    UNION ALL
    (SELECT DISTINCT ON (seller_id) 'dim_seller', seller_id, stamp, order_id FROM raw
     ORDER BY stamp DESC NULLS LAST, seller_city, seller_state, seller_lat, seller_lng, order_id)
)
WHERE natural_id <> ''
