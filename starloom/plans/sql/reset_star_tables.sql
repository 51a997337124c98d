SELECT table_name, column_count, row_count AS rows_before, 0::BIGINT AS rows_after
FROM star_sizes
JOIN (VALUES ('dim_date', 9), ('dim_customer', 7), ('dim_product', 4), ('dim_seller', 6), ('fact_sales', 10))
     AS widths(table_name, column_count) USING (table_name)
WHERE source = 'raw'
