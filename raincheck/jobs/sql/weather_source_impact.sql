SELECT state, city, count(*) AS num_reviews,
       count(*) FILTER (had_precipitation <> (w.precipitation_mm > 0)) AS other_rain,
       count(*) FILTER ([f.max_temp_c >= c FOR c IN [5, 15, 25, 35]]
                        IS DISTINCT FROM [w.max_temp_c >= c FOR c IN [5, 15, 25, 35]]) AS other_band,
       avg(rating) FILTER (had_precipitation) - avg(rating) FILTER (NOT had_precipitation) AS station_rain_effect,
       avg(rating) FILTER (w.precipitation_mm > 0) - avg(rating) FILTER (w.precipitation_mm <= 0) AS series_rain_effect
FROM build_local_weather_facts f
JOIN clean_weather w USING (date)
WHERE had_precipitation IS NOT NULL
GROUP BY state, city
