WITH offers AS (
    SELECT *, count(*) OVER (PARTITION BY seller_id) AS size FROM (SELECT DISTINCT seller_id, product_id FROM sales)
)
SELECT a.seller_id AS seller_a, b.seller_id AS seller_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM offers a
JOIN offers b ON a.product_id = b.product_id AND a.seller_id < b.seller_id
GROUP BY a.seller_id, b.seller_id, a.size, b.size
HAVING similarity >= 0.5
