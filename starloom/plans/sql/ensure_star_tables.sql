WITH declared(table_name, names) AS (
    VALUES ('dim_date', 'date_key full_date year quarter month month_name day day_of_week week_of_year'),
           ('dim_customer', 'customer_key customer_id customer_unique_id '
                            || 'customer_city customer_state cust_lat cust_lng'),
           ('dim_product', 'product_key product_id product_category_name product_category_name_eng'),
           ('dim_seller', 'seller_key seller_id seller_city seller_state seller_lat seller_lng'),
           ('fact_sales', 'date_key customer_key product_key seller_key order_id '
                          || 'price freight_value item_revenue total_payment_value review_score')
)
SELECT table_name, ordinal::INTEGER AS ordinal, column_name,
       CASE WHEN regexp_full_match(column_name, '.*_key|.*year|quarter|month|day.*') THEN 'int'
            WHEN regexp_matches(column_name, '_(lat|lng)$') OR (table_name = 'fact_sales' AND ordinal > 5) THEN 'double'
            ELSE 'string' END AS data_type,
       if(table_name IN ('dim_product', 'dim_seller'), row_count, 0) AS row_count
FROM declared
JOIN star_sizes USING (table_name),
     unnest(string_split(names, ' ')) WITH ORDINALITY AS listed(column_name, ordinal)
WHERE source = 'raw'
