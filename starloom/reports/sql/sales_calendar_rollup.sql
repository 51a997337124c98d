SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END
           AS grain,
       year, quarter, month, count(*) AS items, count(DISTINCT nullif(order_id, '')) AS orders,
       coalesce(sum(item_revenue), 0) AS revenue, coalesce(sum(freight_value), 0) AS freight
FROM (
    SELECT *, year(sale_date)::INTEGER AS year, quarter(sale_date)::INTEGER AS quarter,
           month(sale_date)::INTEGER AS month
    FROM dated_sales
)
GROUP BY ROLLUP (year, quarter, month)
