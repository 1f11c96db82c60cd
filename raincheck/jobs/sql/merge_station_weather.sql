WITH parsed AS (
    SELECT line_no, station_id,
           regexp_replace(date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS d,
           try_cast(regexp_extract(
               min, '^[\s\v\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
           ) AS DOUBLE) AS low,
           try_cast(regexp_extract(
               max, '^[\s\v\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
           ) AS DOUBLE) AS high,
           try_cast(regexp_extract(
               precipitation, '^[\s\v\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
           ) AS DOUBLE) AS inches
    FROM read_weather_csv
), newest AS (
    SELECT station_id,
       CASE WHEN regexp_full_match(d, '\d{8}') AND d >= '0001' THEN try_strptime(d, '%Y%m%d')::DATE END AS date,
           arg_max(low, line_no) FILTER (isfinite(low)) AS low,
           arg_max(high, line_no) FILTER (isfinite(high)) AS high,
           arg_max(inches, line_no) FILTER (isfinite(inches)) AS inches
    FROM parsed
    GROUP BY 1, 2
), merged AS (
    SELECT station_id, date, s AS old,
           coalesce(if(isfinite(low), round_even((low - 32) * 5 / 9 * 10, 0) / 10 + 0, NULL), s.min_temp_c)
               AS min_temp_c,
           coalesce(if(isfinite(high), round_even((high - 32) * 5 / 9 * 10, 0) / 10 + 0, NULL), s.max_temp_c)
               AS max_temp_c,
           coalesce(if(isfinite(inches), round_even(inches * 25.4 * 10, 0) / 10 + 0, NULL), s.precipitation_mm, 0)
               AS precipitation_mm
    FROM clean_station_weather s
    FULL JOIN (
        SELECT * FROM newest
        WHERE station_id IS NOT NULL AND date IS NOT NULL AND coalesce(low, high, inches) IS NOT NULL
    ) USING (station_id, date)
)
SELECT * EXCLUDE (old),
       CASE WHEN old.date IS NULL THEN 'inserted'
            WHEN min_temp_c IS DISTINCT FROM old.min_temp_c OR max_temp_c IS DISTINCT FROM old.max_temp_c
                 OR precipitation_mm <> old.precipitation_mm THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged
