WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_unique_id AS buyer, category, count(DISTINCT customer_unique_id) OVER () AS everyone
    FROM sales
    JOIN categories USING (product_id)
    WHERE customer_unique_id <> '' AND category <> ''
),
holders(buyer, names, everyone) AS (
    SELECT DISTINCT buyer, []::VARCHAR[], everyone FROM bought
    UNION ALL
    SELECT buyer, list_append(names, category), everyone
    FROM holders
    JOIN bought USING (buyer, everyone)
    WHERE category > coalesce(names[-1], '')
    QUALIFY count(*) OVER (PARTITION BY names, category) >= greatest(5, everyone / 200)
)
SELECT names AS categories, len(names)::INTEGER AS set_size, count(*) AS buyers, count(*) / everyone AS support
FROM holders
WHERE len(names) > 0
GROUP BY names, everyone
