WITH days AS (
    SELECT station_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM clean_station_weather
    GROUP BY station_id
), sourced AS (
    SELECT station_id, date,
           coalesce(max(date) FILTER (min_temp_c IS NOT NULL) OVER so_far,
                    min(date) FILTER (min_temp_c IS NOT NULL) OVER ever) AS min_source_date,
           coalesce(max(date) FILTER (max_temp_c IS NOT NULL) OVER so_far,
                    min(date) FILTER (max_temp_c IS NOT NULL) OVER ever) AS max_source_date
    FROM days
    LEFT JOIN clean_station_weather USING (station_id, date)
    WINDOW ever AS (PARTITION BY station_id), so_far AS (PARTITION BY station_id ORDER BY date)
)
SELECT s.station_id, s.date, low.min_temp_c, high.max_temp_c, min_source_date, max_source_date
FROM sourced s
LEFT JOIN clean_station_weather low ON low.station_id = s.station_id AND low.date = min_source_date
LEFT JOIN clean_station_weather high ON high.station_id = s.station_id AND high.date = max_source_date
