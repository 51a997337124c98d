SELECT order_id, CASE WHEN old_rows = 0 THEN 'inserted' WHEN new_rows = 0 THEN 'deleted' ELSE 'changed' END AS status,
       old_rows, new_rows, rows_removed, rows_added
FROM (
    SELECT order_id, count(*) FILTER (bag = 'old') AS old_rows, count(*) FILTER (bag = 'new') AS new_rows,
           count(*) FILTER (bag = 'removed') AS rows_removed, count(*) FILTER (bag = 'added') AS rows_added
    FROM (
        SELECT order_id, 'old' AS bag FROM prior_orders
        UNION ALL SELECT order_id, 'new' FROM raw_orders
        UNION ALL SELECT order_id, 'removed' FROM (FROM prior_orders EXCEPT ALL FROM raw_orders)
        UNION ALL SELECT order_id, 'added' FROM (FROM raw_orders EXCEPT ALL FROM prior_orders)
    )
    GROUP BY order_id
)
WHERE rows_removed + rows_added > 0
