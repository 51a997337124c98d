SELECT d::INTEGER AS day_of_week, h::INTEGER AS hour_of_day, count(order_id) AS items,
       count(DISTINCT nullif(order_id, '')) AS orders, coalesce(sum(item_revenue), 0) AS revenue
FROM (SELECT d, unnest(range(24)) AS h FROM range(1, 8) AS days(d))
LEFT JOIN sales ON dayofweek(sale_time) + 1 = d AND hour(sale_time) = h
GROUP BY d, h
