SELECT DISTINCT ON (seller_id) seller_id, seller_city, seller_state, seller_lat, seller_lng, stamp AS latest_timestamp
FROM messages
WHERE seller_id <> ''
ORDER BY stamp DESC NULLS LAST, seller_city, seller_state, seller_lat, seller_lng
