SELECT category, count(*) AS orders, count(*) FILTER (score = 1) AS score_1, count(*) FILTER (score = 2) AS score_2,
       count(*) FILTER (score = 3) AS score_3, count(*) FILTER (score = 4) AS score_4,
       count(*) FILTER (score = 5) AS score_5, count(*) FILTER (score IS NULL OR score < 1 OR score > 5) AS unscored
FROM (
    SELECT category, floor(min(review_score)) AS score
    FROM order_sales
    JOIN categories USING (product_id)
    GROUP BY category, order_id
)
GROUP BY category
