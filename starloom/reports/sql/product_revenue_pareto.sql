SELECT product_id, row_number() OVER ranking AS place, revenue_cents,
       (sum(revenue_cents) OVER ranking)::BIGINT AS running_cents,
       CASE WHEN 100 * (running_cents - revenue_cents) < 80 * sum(revenue_cents) OVER () THEN 'A'
            WHEN 100 * (running_cents - revenue_cents) < 95 * sum(revenue_cents) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_id, sum(cents)::BIGINT AS revenue_cents FROM sales GROUP BY product_id HAVING revenue_cents > 0)
WINDOW ranking AS (ORDER BY revenue_cents DESC, product_id)
