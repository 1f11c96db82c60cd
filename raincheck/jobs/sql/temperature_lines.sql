-- The single temperature series with its day parsed and its readings in Celsius.
SELECT line_no, min, max,
       CASE WHEN regexp_full_match(d, '\d{8}') AND d >= '0001' THEN try_strptime(d, '%Y%m%d')::DATE END AS day,
       if(isfinite(low), round_even((low - 32) * 5 / 9 * 10, 0) / 10 + 0, NULL) AS min_temp_c,
       if(isfinite(high), round_even((high - 32) * 5 / 9 * 10, 0) / 10 + 0, NULL) AS max_temp_c
FROM (
    SELECT *,
           regexp_replace(date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS d,
           try_cast(regexp_extract(
               min, '^[\s\v\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
           ) AS DOUBLE) AS low,
           try_cast(regexp_extract(
               max, '^[\s\v\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
           ) AS DOUBLE) AS high
    FROM daily_temperature
)
