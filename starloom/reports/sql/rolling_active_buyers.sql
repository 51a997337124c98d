WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS today FROM buyer_sales
)
SELECT today AS sale_date,
       count(DISTINCT customer_unique_id) FILTER (s.sale_date = today) AS buyers_1d,
       count(DISTINCT customer_unique_id) FILTER (s.sale_date >= today - 6) AS buyers_7d,
       count(DISTINCT customer_unique_id) AS buyers_30d
FROM calendar
LEFT JOIN buyer_sales s ON s.sale_date BETWEEN today - 29 AND today
GROUP BY today
