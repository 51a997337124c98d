SELECT month_key, count(*) AS raw_rows, count(*) FILTER (is_sale) AS fact_rows,
       count(*) FILTER (NOT is_sale) AS rejected_rows, coalesce(sum(cents), 0)::BIGINT AS raw_cents,
       coalesce(sum(cents) FILTER (is_sale), 0)::BIGINT AS fact_cents,
       coalesce(sum(cents) FILTER (NOT is_sale), 0)::BIGINT AS rejected_cents
FROM raw
GROUP BY month_key
