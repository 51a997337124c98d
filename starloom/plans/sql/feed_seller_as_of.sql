SELECT DISTINCT ON (m.feed_id)
       m.feed_id, m.seller_id, m.sale_time AS purchased_at, r.sale_time AS known_at, r.seller_city, r.seller_state
FROM messages m
LEFT JOIN raw r ON r.seller_id = m.seller_id AND r.seller_id <> '' AND r.sale_time <= m.sale_time
ORDER BY r.sale_time DESC, r.seller_city, r.seller_state
