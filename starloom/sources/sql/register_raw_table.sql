SELECT count(*) - count(DISTINCT file_name) AS total_rows FROM extract_lines
