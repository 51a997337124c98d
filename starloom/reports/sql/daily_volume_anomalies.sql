WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date FROM dated_sales
),
daily AS (SELECT sale_date, count(order_id) AS items FROM calendar LEFT JOIN dated_sales USING (sale_date) GROUP BY ALL)
SELECT d.sale_date, d.items, median(near.items) AS usual_items,
       CASE WHEN d.items = 0 THEN 'missing' WHEN d.items < usual_items THEN 'low' ELSE 'high' END AS status
FROM daily d
JOIN daily near ON dayofweek(near.sale_date) = dayofweek(d.sale_date) AND abs(near.sale_date - d.sale_date) <= 28
GROUP BY d.sale_date, d.items
HAVING abs(d.items - usual_items) > greatest(usual_items / 2, 4 * sqrt(usual_items + 1))
