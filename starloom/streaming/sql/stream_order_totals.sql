SELECT order_id, count(DISTINCT sent_at) AS versions, max(sent_at) AS last_sent_at,
       count(*) FILTER (is_newest) AS items, coalesce(sum(cents) FILTER (is_newest), 0)::BIGINT AS revenue_cents,
       min(review_score) FILTER (is_newest) AS review_score
FROM (SELECT *, sent_at = max(sent_at) OVER (PARTITION BY order_id) AS is_newest FROM messages WHERE order_id <> '')
GROUP BY order_id
