WITH buyers AS (
    SELECT customer_unique_id, (max(max(sale_date)) OVER () - max(sale_date))::INTEGER AS recency_days,
           count(DISTINCT nullif(order_id, '')) AS orders, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
    FROM buyer_sales
    GROUP BY customer_unique_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue_cents) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
