SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS deliveries, count(DISTINCT feed_id) AS messages,
       count(DISTINCT feed_id) FILTER (NOT is_sale) AS rejected,
       count(DISTINCT feed_id) FILTER (sale_date IS NULL) AS undated,
       count(DISTINCT feed_id) FILTER (sale_date + 2 <= sent_at::DATE) AS late
FROM item_rows
WHERE source = 'feed'
GROUP BY hour_start
