WITH outcomes AS (
    SELECT CASE WHEN order_id IS NULL THEN 1 WHEN stamp IS NULL THEN 2 WHEN coalesce(customer_id, '') = '' THEN 3
                WHEN coalesce(product_id, '') = '' THEN 4 WHEN coalesce(seller_id, '') = '' THEN 5 ELSE 6 END AS ends_at
    FROM raw
)
SELECT step_no::INTEGER AS step_no, step, count(*) FILTER (ends_at = step_no) AS rows_dropped,
       count(*) FILTER (ends_at > step_no) AS rows_left
FROM unnest(['has_order', 'has_timestamp', 'in_dim_customer', 'in_dim_product', 'in_dim_seller'])
     WITH ORDINALITY AS steps(step, step_no)
LEFT JOIN outcomes ON ends_at >= step_no
GROUP BY ALL
