-- One row per raw station line and field, with the day parsed and the value in metric units.
SELECT line_no, station_id, field, reading,
       CASE WHEN regexp_full_match(d, '\d{8}') AND d >= '0001' THEN try_strptime(d, '%Y%m%d')::DATE END AS day,
       CASE WHEN field = 'precipitation' THEN if(isfinite(number), round_even(number * 25.4 * 10, 0) / 10 + 0, NULL)
            ELSE if(isfinite(number), round_even((number - 32) * 5 / 9 * 10, 0) / 10 + 0, NULL) END AS value
FROM (
    SELECT *,
           regexp_replace(date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS d,
           try_cast(regexp_extract(
               reading, '^[\s\v\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
           ) AS DOUBLE) AS number
    FROM (
        SELECT line_no, station_id, date, 'min' AS field, min AS reading FROM station_temperature
        UNION ALL SELECT line_no, station_id, date, 'max', max FROM station_temperature
        UNION ALL SELECT line_no, station_id, date, 'precipitation', precipitation FROM station_precipitation
    )
)
