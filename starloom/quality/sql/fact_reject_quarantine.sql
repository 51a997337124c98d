SELECT *, concat_ws(',',
           if(order_id IS NULL, 'no_order', NULL),
           if(order_purchase_timestamp IS NULL, 'no_timestamp', NULL),
           if(customer_id <> '', NULL, 'no_customer'),
           if(product_id <> '', NULL, 'no_product'),
           if(seller_id <> '', NULL, 'no_seller')) AS reasons
FROM raw_orders
WHERE reasons <> ''
