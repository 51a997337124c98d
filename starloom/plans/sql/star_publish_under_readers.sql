SELECT opened, release, row_count AS extract_sales, row_count AS star_sales, 0::BIGINT AS mismatched_sales
FROM (VALUES ('before', 1, 'prior'), ('during', 1, 'prior'), ('after', 2, 'raw')) AS readers(opened, release, source)
JOIN star_sizes USING (source)
WHERE table_name = 'fact_sales'
