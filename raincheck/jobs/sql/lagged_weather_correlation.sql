SELECT measure, lag_days::INT AS lag_days, count(rating) AS num_reviews,
       CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT value) FILTER (rating IS NOT NULL) > 1
            THEN corr(rating, value) END AS correlation
FROM (VALUES ('min_temp_c'), ('max_temp_c'), ('precipitation_mm')) AS measures(measure)
JOIN range(8) AS lags(lag_days) ON true
LEFT JOIN (
    SELECT * FROM clean_weather UNPIVOT (value FOR measure IN (min_temp_c, max_temp_c, precipitation_mm))
) USING (measure)
LEFT JOIN facts_with_days ON full_date = date + lag_days::INT
GROUP BY 1, 2
