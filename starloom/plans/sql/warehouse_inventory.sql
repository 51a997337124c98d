SELECT unnest(['raw_lines', 'raw_orders', 'dim_date', 'dim_customer', 'dim_product', 'dim_seller', 'fact_sales'])
           AS table_name,
       unnest(['external', 'view', 'managed', 'managed', 'managed', 'managed', 'managed']) AS kind,
       unnest([1, 23, 9, 7, 4, 6, 10]) AS column_count,
       unnest([(SELECT count(*) FROM extract_lines), count(*),
               count(DISTINCT coalesce(date_key, 0)) FILTER (stamp <> ''), count(DISTINCT nullif(customer_id, '')),
               count(DISTINCT nullif(product_id, '')), count(DISTINCT nullif(seller_id, '')),
               count(*) FILTER (is_sale)]) AS row_count
FROM item_rows
WHERE source = 'lenient'
