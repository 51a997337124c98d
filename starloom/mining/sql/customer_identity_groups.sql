WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, nullif(customer_unique_id, '') AS person FROM raw_orders WHERE customer_id <> ''
),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM links
    UNION
    SELECT b.customer_id, origin
    FROM reached
    JOIN links a USING (customer_id)
    JOIN links b ON a.person = b.person AND origin < b.customer_id
),
labelled AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id),
sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS accounts, count(DISTINCT person) AS persons
    FROM labelled
    JOIN links USING (customer_id)
    GROUP BY group_id
)
SELECT customer_id, group_id, accounts, persons FROM labelled JOIN sizes USING (group_id)
