SELECT station_id, date, issue, min_temp_c, max_temp_c, precipitation_mm
FROM (
    SELECT w.*,
           w.min_temp_c NOT BETWEEN -90 AND 57 OR w.max_temp_c NOT BETWEEN -90 AND 57
               OR w.precipitation_mm NOT BETWEEN 0 AND 1825 AS out_of_range,
           w.min_temp_c > w.max_temp_c AS low_above_high,
           (w.max_temp_c - yesterday.max_temp_c > 8.05 AND w.max_temp_c - tomorrow.max_temp_c > 8.05)
               OR (yesterday.max_temp_c - w.max_temp_c > 8.05 AND tomorrow.max_temp_c - w.max_temp_c > 8.05) AS spike,
           w.min_temp_c = yesterday.min_temp_c AND w.min_temp_c = earlier.min_temp_c
               AND w.max_temp_c = yesterday.max_temp_c AND w.max_temp_c = earlier.max_temp_c AS stuck
    FROM clean_station_weather w
    LEFT JOIN clean_station_weather earlier ON earlier.station_id = w.station_id AND earlier.date = w.date - 2
    LEFT JOIN clean_station_weather yesterday ON yesterday.station_id = w.station_id AND yesterday.date = w.date - 1
    LEFT JOIN clean_station_weather tomorrow ON tomorrow.station_id = w.station_id AND tomorrow.date = w.date + 1
) UNPIVOT (found FOR issue IN (out_of_range, low_above_high, spike, stuck))
WHERE found
