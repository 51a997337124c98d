WITH placed AS (
    SELECT *, first(seller_state) OVER (PARTITION BY seller_id, sale_time ORDER BY seller_city, seller_state)
                  AS state_then
    FROM raw
    WHERE sale_time IS NOT NULL
)
SELECT state_then, s.seller_state AS state_now, count(DISTINCT seller_id) AS sellers, count(*) AS items,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM placed
JOIN dim_seller s USING (seller_id)
WHERE is_sale
GROUP BY ALL
