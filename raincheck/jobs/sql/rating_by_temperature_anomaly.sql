SELECT month(date)::INT AS month,
       CASE WHEN excess < -5 * days THEN 'colder' WHEN excess > 5 * days THEN 'warmer' ELSE 'usual' END AS anomaly,
       count(*) AS num_reviews, avg(rating) AS average_rating
FROM build_local_weather_facts
JOIN (
    SELECT station_id, date, count(*) OVER season AS days,
           max_temp_c::DECIMAL(18, 1) * days - sum(max_temp_c::DECIMAL(18, 1)) OVER season AS excess
    FROM clean_station_weather
    WHERE max_temp_c IS NOT NULL
    WINDOW season AS (PARTITION BY station_id, month(date))
) USING (station_id, date)
GROUP BY ALL
