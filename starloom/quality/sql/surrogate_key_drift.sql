WITH ids AS (
    UNPIVOT (SELECT source, customer_id AS dim_customer, product_id AS dim_product, seller_id AS dim_seller
             FROM item_rows)
    ON dim_customer, dim_product, dim_seller INTO NAME dimension VALUE natural_id
),
keyed AS (
    SELECT DISTINCT *, (dense_rank() OVER (PARTITION BY source, dimension ORDER BY natural_id))::INTEGER AS k
    FROM ids
    WHERE natural_id <> ''
)
SELECT dimension, natural_id, o.k AS old_key, n.k AS new_key,
       CASE WHEN o.k IS NULL THEN 'added' WHEN n.k IS NULL THEN 'removed' WHEN o.k = n.k THEN 'same' ELSE 'moved' END
           AS status
FROM (FROM keyed WHERE source = 'prior') o
FULL JOIN (FROM keyed WHERE source = 'raw') n USING (dimension, natural_id)
