WITH usual AS (
    SELECT DISTINCT ON (product_category_name) product_category_name, product_category_name_eng AS usual_name
    FROM raw
    WHERE product_category_name <> '' AND product_category_name_eng <> ''
    GROUP BY product_category_name, product_category_name_eng
    ORDER BY count(*) DESC, product_category_name_eng
)
SELECT product_id, product_category_name,
       if(product_category_name_eng <> '', product_category_name_eng, usual_name) AS english_name,
       CASE WHEN product_category_name_eng <> '' THEN 'own' WHEN usual_name IS NULL THEN 'none' ELSE 'lookup' END
           AS origin
FROM dim_product
LEFT JOIN usual USING (product_category_name)
