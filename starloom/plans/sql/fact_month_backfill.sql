SELECT month_key, count(*) AS items, coalesce(sum(item_revenue), 0) AS revenue
FROM item_rows
WHERE is_sale AND source = if(month_key >= 202304, 'raw', 'prior')
GROUP BY month_key
