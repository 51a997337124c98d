WITH accounts AS (
    SELECT customer_id,
           NOT coalesce(bool_or(sale_date >= '2023-01-01' OR customer_unique_id IN (
               SELECT customer_unique_id FROM raw WHERE sale_date >= '2023-01-01' AND customer_unique_id <> ''
           )), false) AS erased,
           count(coalesce(customer_unique_id, customer_city, customer_state, cust_city, cust_state,
                          cust_lat::VARCHAR, cust_lng::VARCHAR)) AS details
    FROM raw
    GROUP BY customer_id
)
SELECT customer_key, customer_id,
       if(erased, NULL, customer_unique_id) AS customer_unique_id,
       if(erased, NULL, customer_city) AS customer_city,
       if(erased, NULL, customer_state) AS customer_state,
       if(erased, NULL, cust_lat) AS cust_lat,
       if(erased, NULL, cust_lng) AS cust_lng,
       erased,
       if(erased, 0, details) AS detail_rows
FROM dim_customer
JOIN accounts USING (customer_id)
