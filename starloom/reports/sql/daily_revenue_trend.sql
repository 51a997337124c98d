WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date FROM dated_sales
),
daily AS (
    SELECT sale_date, count(order_id) AS items, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
    FROM calendar
    LEFT JOIN dated_sales USING (sale_date)
    GROUP BY sale_date
)
SELECT *, (sum(revenue_cents) OVER (ORDER BY sale_date ROWS 6 PRECEDING))::BIGINT AS week_cents,
       (sum(revenue_cents) OVER (ORDER BY sale_date))::BIGINT AS running_cents
FROM daily
