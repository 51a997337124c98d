SELECT *, first(customer_city) OVER (PARTITION BY customer_state, folded_name ORDER BY row_count DESC, customer_city)
              AS standard_name
FROM (
    SELECT customer_state, customer_city, count(*) AS row_count,
           trim(regexp_replace(lower(strip_accents(customer_city)), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded_name
    FROM raw_orders
    WHERE customer_city <> ''
    GROUP BY customer_state, customer_city
)
