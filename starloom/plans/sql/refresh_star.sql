SELECT table_name, row_count FROM star_sizes WHERE source = 'raw'
