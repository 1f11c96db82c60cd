SELECT station_id, count(*) AS shared_days,
       avg(((s.precipitation_mm > 0) = (w.precipitation_mm > 0))::INT) AS wet_agreement,
       count(s.max_temp_c - w.max_temp_c) AS temperature_days,
       avg(abs(s.max_temp_c - w.max_temp_c)) AS mean_abs_difference_c,
       CASE WHEN count(DISTINCT s.max_temp_c) FILTER (w.max_temp_c IS NOT NULL) > 1
             AND count(DISTINCT w.max_temp_c) FILTER (s.max_temp_c IS NOT NULL) > 1
            THEN corr(s.max_temp_c, w.max_temp_c) END AS correlation
FROM clean_station_weather s
JOIN clean_weather w USING (date)
GROUP BY station_id
