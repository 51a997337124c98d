SELECT DISTINCT date_key, strftime(sale_date, '%Y-%m-%d') AS full_date, year(sale_date)::INTEGER AS year,
       quarter(sale_date)::INTEGER AS quarter, month(sale_date)::INTEGER AS month, monthname(sale_date) AS month_name,
       day(sale_date)::INTEGER AS day, (dayofweek(sale_date) + 1)::INTEGER AS day_of_week,
       weekofyear(sale_date)::INTEGER AS week_of_year
FROM raw
WHERE stamp <> ''
