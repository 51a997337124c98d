WITH cells AS (
    SELECT is_new, column_name, nullif(value, '') AS value
    FROM (
        SELECT false AS is_new, COLUMNS(*)::VARCHAR FROM prior_orders
        UNION ALL
        SELECT true, COLUMNS(*)::VARCHAR FROM raw_orders
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_new)))
),
kinds AS (SELECT column_name, column_type = 'DOUBLE' AS is_number FROM (DESCRIBE raw_orders)),
gaps AS (
    SELECT column_name, if(is_number, try_cast(value AS DOUBLE), NULL) AS number, if(is_number, NULL, value) AS text,
           count(*) FILTER (is_new) / nullif(sum(count(*) FILTER (is_new)) OVER whole, 0)
           - count(*) FILTER (NOT is_new) / nullif(sum(count(*) FILTER (NOT is_new)) OVER whole, 0) AS gap
    FROM cells
    JOIN kinds USING (column_name)
    WHERE value IS NOT NULL
    GROUP BY 1, 2, 3
    WINDOW whole AS (PARTITION BY column_name)
),
distances AS (
    SELECT column_name, if(count(number) > 0, max(abs(so_far)), sum(abs(gap)) / 2) AS distance
    FROM (SELECT *, sum(gap) OVER (PARTITION BY column_name ORDER BY number) AS so_far FROM gaps)
    GROUP BY column_name
)
SELECT column_name,
       avg((value IS NULL)::INTEGER) FILTER (NOT is_new) AS old_missing_share,
       avg((value IS NULL)::INTEGER) FILTER (is_new) AS new_missing_share,
       any_value(distance) AS distance
FROM kinds
LEFT JOIN cells USING (column_name)
LEFT JOIN distances USING (column_name)
GROUP BY column_name
