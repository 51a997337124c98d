WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS('_id$|timestamp|category|city|state') FROM raw_orders)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT *
    FROM (SELECT COLUMNS('price|_value|revenue|score|_lat|_lng') FROM raw_orders)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cells.column_name) AS row_count, row_count - count(text) - count(number) AS null_count,
       count(*) FILTER (text = '') AS empty_count, count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
       max(length(text))::INTEGER AS max_length, min(number) AS min_value, max(number) AS max_value
FROM (DESCRIBE raw_orders)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
