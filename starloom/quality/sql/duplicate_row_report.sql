SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL HAVING copies > 1
