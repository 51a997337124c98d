WITH stakes AS (
    SELECT order_id, seller_id, sum(greatest(cents, 0)) AS weight,
           round(max(max(total_payment_value)) OVER (PARTITION BY order_id) * 100)::HUGEINT AS payment
    FROM order_sales
    GROUP BY order_id, seller_id
),
weighed AS (
    SELECT *, if(sum(weight) OVER (PARTITION BY order_id) = 0, 1, weight) AS parts FROM stakes WHERE payment >= 0
),
shares AS (
    SELECT *, sum(parts) OVER (PARTITION BY order_id) AS whole,
           payment * parts // whole AS base, payment * parts % whole AS rest
    FROM weighed
)
SELECT order_id, seller_id, weight::BIGINT AS weight_cents,
       (base + if(row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, seller_id)
                  <= payment - sum(base) OVER (PARTITION BY order_id), 1, 0))::BIGINT AS paid_cents
FROM shares
