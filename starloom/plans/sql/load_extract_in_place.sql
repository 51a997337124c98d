SELECT table_name, row_count FROM star_sizes WHERE source = 'lenient'
UNION ALL
SELECT 'raw_orders', count(*) FROM data_lines
