WITH active AS (SELECT DISTINCT seller_id, date_trunc('month', sale_date) AS seen FROM dated_sales),
calendar AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 MONTH)) AS this_month FROM active),
standing AS (
    SELECT this_month, bool_or(seen = this_month) AS is_active, bool_or(seen < this_month) AS is_known,
           bool_or(seen = this_month - INTERVAL 1 MONTH) AS was_active
    FROM calendar
    JOIN active ON seen <= this_month
    GROUP BY this_month, seller_id
)
SELECT strftime(this_month, '%Y%m')::INTEGER AS month_key,
       count(*) FILTER (is_active) AS active_sellers,
       count(*) FILTER (is_active AND NOT is_known) AS new_sellers,
       count(*) FILTER (is_active AND was_active) AS retained_sellers,
       count(*) FILTER (is_active AND is_known AND NOT was_active) AS returned_sellers,
       count(*) FILTER (was_active AND NOT is_active) AS lost_sellers
FROM standing
GROUP BY this_month
