-- Tables that the statements in the sql folders share, over views named after the four input tables.
WITH data_lines AS (
    SELECT file_name, line_text
    FROM extract_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
),
line_fields AS (
    SELECT 'lenient' AS source, file_name, string_split(line_text, ',') AS fields
    FROM data_lines
    UNION ALL
    SELECT 'quoted', file_name,
           [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)]
    FROM data_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){23}')
),
parsed_lines AS (
    SELECT source, file_name, t[1] AS order_id, t[2] AS order_purchase_timestamp, t[3] AS customer_unique_id,
           t[4] AS customer_id, t[5] AS product_id, t[6] AS product_category_name,
           t[7] AS product_category_name_eng, t[8] AS seller_id, n[9] AS price, n[10] AS freight_value,
           n[11] AS item_revenue, n[12] AS total_payment_value, n[13] AS review_score, n[14] AS cust_lat,
           n[15] AS cust_lng, t[16] AS cust_city, t[17] AS cust_state, t[18] AS customer_city,
           t[19] AS customer_state, n[20] AS seller_lat, n[21] AS seller_lng, t[22] AS seller_city,
           t[23] AS seller_state
    FROM (
        SELECT source, file_name,
               [nullif(f, '\N') FOR f IN fields] AS t,
               [if(regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(trim(f) AS DOUBLE), NULL)
                FOR f IN fields] AS n
        FROM line_fields
    )
),
item_rows AS (
    SELECT *,
           order_purchase_timestamp AS stamp,
           if(regexp_matches(stamp, '^\d{4}-\d\d-\d\d'), try_strptime(left(stamp, 10), '%Y-%m-%d'), NULL)::DATE
               AS sale_date,
           if(regexp_full_match(stamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
              try_strptime(stamp, '%Y-%m-%d %H:%M:%S'), NULL) AS sale_time,
           strftime(sale_date, '%Y%m%d')::INTEGER AS date_key,
           strftime(sale_date, '%Y%m')::INTEGER AS month_key,
           round(item_revenue * 100)::BIGINT AS cents,
           coalesce(order_id IS NOT NULL AND stamp IS NOT NULL
                    AND customer_id <> '' AND product_id <> '' AND seller_id <> '', false) AS is_sale
    FROM (
        SELECT 'raw' AS source, * FROM raw_orders
        UNION ALL BY NAME SELECT 'prior' AS source, * FROM prior_orders
        UNION ALL BY NAME SELECT 'feed' AS source, * FROM order_feed
        UNION ALL BY NAME SELECT * FROM parsed_lines
    )
),
raw AS (SELECT * FROM item_rows WHERE source = 'raw'),
earlier AS (SELECT * FROM item_rows WHERE source = 'prior'),
messages AS (SELECT DISTINCT * FROM item_rows WHERE source = 'feed'),
sales AS (SELECT * FROM raw WHERE is_sale),
order_sales AS (SELECT * FROM sales WHERE order_id <> ''),
dated_sales AS (SELECT * FROM sales WHERE sale_date IS NOT NULL),
buyer_sales AS (SELECT * FROM dated_sales WHERE customer_unique_id <> ''),
dim_customer AS (
    SELECT (row_number() OVER (ORDER BY customer_id))::INTEGER AS customer_key, *
    FROM (
        SELECT DISTINCT ON (customer_id)
               customer_id, customer_unique_id, customer_city, customer_state, cust_lat, cust_lng
        FROM raw
        WHERE customer_id <> ''
        ORDER BY stamp DESC NULLS LAST, customer_unique_id, customer_city, customer_state, cust_lat, cust_lng
    )
),
dim_product AS (
    SELECT (row_number() OVER (ORDER BY product_id))::INTEGER AS product_key, *
    FROM (
        SELECT DISTINCT ON (product_id) product_id, product_category_name, product_category_name_eng
        FROM raw
        WHERE product_id <> ''
        ORDER BY stamp DESC NULLS LAST, product_category_name, product_category_name_eng
    )
),
dim_seller AS (
    SELECT (row_number() OVER (ORDER BY seller_id))::INTEGER AS seller_key, *
    FROM (
        SELECT DISTINCT ON (seller_id) seller_id, seller_city, seller_state, seller_lat, seller_lng
        FROM raw
        WHERE seller_id <> ''
        ORDER BY stamp DESC NULLS LAST, seller_city, seller_state, seller_lat, seller_lng
    )
),
categories AS (SELECT product_id, product_category_name AS category FROM dim_product),
star_sizes AS (
    UNPIVOT (
        SELECT source,
               count(DISTINCT coalesce(date_key, 0)) FILTER (stamp <> '') AS dim_date,
               count(DISTINCT nullif(customer_id, '')) AS dim_customer,
               count(DISTINCT nullif(product_id, '')) AS dim_product,
               count(DISTINCT nullif(seller_id, '')) AS dim_seller,
               count(*) FILTER (is_sale) AS fact_sales
        FROM (VALUES ('raw'), ('prior'), ('lenient')) AS extracts(source)
        LEFT JOIN item_rows USING (source)
        GROUP BY source
    ) ON dim_date, dim_customer, dim_product, dim_seller, fact_sales INTO NAME table_name VALUE row_count
)
