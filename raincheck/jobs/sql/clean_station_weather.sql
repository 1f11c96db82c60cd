SELECT station_id, day AS date,
       max(value) FILTER (field = 'min') AS min_temp_c,
       max(value) FILTER (field = 'max') AS max_temp_c,
       coalesce(max(value) FILTER (field = 'precipitation'), 0) AS precipitation_mm
FROM first_station_readings
GROUP BY station_id, day
