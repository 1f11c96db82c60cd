SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date,
       year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
       (isodow(d) - 1)::INT AS day_of_week, dayname(d) AS day_name, monthname(d) AS month_name,
       quarter(d)::INT AS quarter, isodow(d) >= 6 AS is_weekend, max_temp_c, min_temp_c,
       coalesce(w.precipitation_mm, 0) AS precipitation_mm,
       coalesce(w.precipitation_mm, 0) > 0 AS had_precipitation
FROM (SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS d FROM date_overlap)
LEFT JOIN clean_weather w ON w.date = d
