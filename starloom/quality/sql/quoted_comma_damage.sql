WITH lines AS (
    SELECT string_split(line_text, ',') AS lenient,
           [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS meant
    FROM data_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){23}')
),
cells AS (SELECT unnest(range(1, 24)) AS ordinal, [unnest(lenient[1:23]), unnest(meant)] AS fields FROM lines),
readings AS (
    SELECT ordinal, [nullif(f, '\N') FOR f IN fields] AS t,
           [if(regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(trim(f) AS DOUBLE), NULL)
            FOR f IN fields] AS n
    FROM cells
)
SELECT column_name, count(t) AS well_formed_lines,
       count(*) FILTER (if(column_type = 'DOUBLE', n[1] IS DISTINCT FROM n[2], t[1] IS DISTINCT FROM t[2]))
           AS misread_lines
FROM (SELECT *, row_number() OVER () AS ordinal FROM (DESCRIBE raw_orders))
LEFT JOIN readings USING (ordinal)
GROUP BY column_name
