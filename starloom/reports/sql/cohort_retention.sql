WITH placed AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_unique_id)) AS cohort FROM buyer_sales
),
sizes AS (SELECT cohort, count(DISTINCT customer_unique_id) AS cohort_size FROM placed GROUP BY cohort)
SELECT strftime(cohort, '%Y%m')::INTEGER AS cohort_month,
       date_diff('month', cohort, sale_date)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_unique_id) AS active_buyers, active_buyers / cohort_size AS retention,
       coalesce(sum(item_revenue), 0) AS revenue
FROM placed
JOIN sizes USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
