SELECT *
FROM raw_orders
WHERE coalesce(NOT regexp_matches(COLUMNS(*)::VARCHAR, '[,\r\n]|^\\N$'), true)
