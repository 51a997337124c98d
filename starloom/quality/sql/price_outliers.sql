WITH priced AS (
    SELECT order_id, product_id, seller_id, category, round(price * 100)::BIGINT AS price_cents
    FROM sales
    JOIN categories USING (product_id)
    WHERE price IS NOT NULL
),
sorted AS (SELECT category, list(price_cents ORDER BY price_cents) AS prices FROM priced GROUP BY category),
quartiles AS (
    SELECT category, prices[ceil(len(prices) / 4)::BIGINT] AS q1_cents,
           prices[ceil(3 * len(prices) / 4)::BIGINT] AS q3_cents
    FROM sorted
)
SELECT priced.*, q1_cents, q3_cents
FROM priced
JOIN quartiles ON priced.category IS NOT DISTINCT FROM quartiles.category
WHERE price_cents <= 0 OR greatest(q1_cents - price_cents, price_cents - q3_cents) > 3 * (q3_cents - q1_cents)
