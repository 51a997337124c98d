WITH keyed AS (
    SELECT if(source = 'raw', 'current', 'stale') AS star, is_sale, date_key::BIGINT AS dim_date,
           if(customer_id <> '', dense_rank() OVER (PARTITION BY source ORDER BY nullif(customer_id, '')), NULL)
               AS dim_customer,
           if(product_id <> '', dense_rank() OVER (PARTITION BY source ORDER BY nullif(product_id, '')), NULL)
               AS dim_product,
           if(seller_id <> '', dense_rank() OVER (PARTITION BY source ORDER BY nullif(seller_id, '')), NULL)
               AS dim_seller
    FROM item_rows
    WHERE source IN ('raw', 'prior')
),
cells AS (FROM keyed UNPIVOT INCLUDE NULLS (k FOR dimension IN (dim_date, dim_customer, dim_product, dim_seller))),
known AS (SELECT DISTINCT star, dimension, k FROM cells WHERE k IS NOT NULL),
facts AS (SELECT dimension, k FROM cells WHERE star = 'current' AND is_sale)
SELECT s AS star, d AS dimension,
       (SELECT count(*) FROM known WHERE known.star = s AND known.dimension = d) AS members,
       (SELECT count(*) FROM known ANTI JOIN facts USING (dimension, k) WHERE known.star = s AND known.dimension = d)
           AS unused_members,
       (SELECT count(*) FROM facts WHERE facts.dimension = d AND k IS NULL) AS null_key_facts,
       (SELECT count(k) FROM facts ANTI JOIN (FROM known WHERE known.star = s) USING (dimension, k)
        WHERE facts.dimension = d) AS orphan_facts
FROM unnest(['current', 'stale']) AS stars(s),
     unnest(['dim_date', 'dim_customer', 'dim_product', 'dim_seller']) AS dimensions(d)
