SELECT coalesce(spell, 0)::INT AS spell_day, count(*) AS num_reviews,
       count(DISTINCT (station_id, date)) AS station_days, avg(rating) AS average_rating
FROM build_local_weather_facts
LEFT JOIN (
    SELECT station_id, date, row_number() OVER (PARTITION BY station_id, run ORDER BY date) AS spell
    FROM (
        SELECT *, date - (row_number() OVER (PARTITION BY station_id ORDER BY date))::INT AS run
        FROM clean_station_weather
        WHERE precipitation_mm > 0
    )
) USING (station_id, date)
WHERE had_precipitation IS NOT NULL
GROUP BY 1
