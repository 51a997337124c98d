SELECT order_id, coalesce(sum(cents), 0)::BIGINT AS item_cents,
       max(round(total_payment_value * 100))::BIGINT AS paid_cents, paid_cents - item_cents AS gap_cents,
       CASE WHEN gap_cents > 0 THEN 'overpaid' WHEN gap_cents < 0 THEN 'underpaid' ELSE 'no_payment' END AS status
FROM order_sales
GROUP BY order_id
HAVING coalesce(abs(gap_cents) > 1, true)
