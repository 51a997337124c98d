WITH distances AS (
    SELECT customer_id, seller_id,
           sin(radians(cust_lat - seller_lat) / 2) ** 2
           + cos(radians(seller_lat)) * cos(radians(cust_lat)) * sin(radians(cust_lng - seller_lng) / 2) ** 2 AS h,
           round(2 * 6371000 * asin(sqrt(least(abs(h), 1))))::INTEGER AS distance_m
    FROM dim_customer
    JOIN dim_seller ON seller_lat BETWEEN cust_lat - 0.5 AND cust_lat + 0.5
    WHERE abs(cust_lat) <= 90 AND abs(seller_lat) <= 90 AND abs(cust_lng) <= 180 AND abs(seller_lng) <= 180
)
SELECT DISTINCT ON (customer_id) customer_id, seller_id, distance_m
FROM dim_customer
LEFT JOIN (FROM distances WHERE distance_m <= 50000) USING (customer_id)
ORDER BY distance_m, seller_id
