WITH trips AS (
    SELECT *, sin(radians(cust_lat - seller_lat) / 2) ** 2
              + cos(radians(seller_lat)) * cos(radians(cust_lat)) * sin(radians(cust_lng - seller_lng) / 2) ** 2 AS h,
           if(abs(cust_lat) <= 90 AND abs(seller_lat) <= 90 AND abs(cust_lng) <= 180 AND abs(seller_lng) <= 180,
              2 * 6371 * asin(sqrt(least(h, 1))), NULL) AS km
    FROM sales
)
SELECT (floor(km / 250) * 250)::INTEGER AS band_km, count(*) AS items, avg(km) AS mean_km,
       avg(freight_value) AS mean_freight, median(freight_value) AS median_freight, avg(review_score) AS mean_score
FROM trips
GROUP BY band_km
