WITH monthly AS (
    SELECT category, month_key, date_trunc('month', sale_date) AS start, coalesce(sum(cents), 0)::BIGINT AS cents
    FROM dated_sales
    JOIN categories USING (product_id)
    GROUP BY ALL
)
SELECT this.category, this.month_key, this.cents AS revenue_cents,
       (this.cents - m.cents) / m.cents AS month_growth, (this.cents - y.cents) / y.cents AS year_growth
FROM monthly this
LEFT JOIN monthly m
       ON m.category IS NOT DISTINCT FROM this.category AND m.start + INTERVAL 1 MONTH = this.start AND m.cents > 0
LEFT JOIN monthly y
       ON y.category IS NOT DISTINCT FROM this.category AND y.start + INTERVAL 1 YEAR = this.start AND y.cents > 0
