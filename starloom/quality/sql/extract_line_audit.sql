WITH header AS (SELECT string_agg(column_name, ',') AS header FROM (DESCRIBE raw_orders)),
lines AS (
    SELECT *, line_no > min(line_no) OVER (PARTITION BY file_name) AS is_data, string_split(line_text, ',') AS fields
    FROM extract_lines, header
)
SELECT file_name,
       bool_or(NOT is_data AND line_text IN (header, chr(65279) || header)) AS header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND line_text = '') AS empty_lines,
       count(*) FILTER (is_data AND line_text <> '' AND len(fields) < 23) AS short_lines,
       count(*) FILTER (is_data AND len(fields) > 23) AS long_lines,
       count(*) FILTER (is_data AND line_text = header) AS repeated_headers,
       count(*) FILTER (is_data AND len(fields) = 23 AND line_text <> header AND NOT list_bool_and(
           [regexp_full_match(f, '|\\N| *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            FOR f IN fields[9:15] || fields[20:21]]
       )) AS bad_number_lines
FROM lines
GROUP BY file_name
