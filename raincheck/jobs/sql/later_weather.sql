-- The later delivery of the single series, cleaned like the first.
WITH readings AS (
    SELECT line_no, date, 'min' AS field, min AS reading FROM later_temperature
    UNION ALL SELECT line_no, date, 'max', max FROM later_temperature
    UNION ALL SELECT line_no, date, 'precipitation', precipitation FROM later_precipitation
), parsed AS (
    SELECT line_no, field,
           regexp_replace(date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS d,
           CASE WHEN regexp_full_match(d, '\d{8}') AND d >= '0001' THEN try_strptime(d, '%Y%m%d')::DATE END AS day,
           try_cast(regexp_extract(
               reading, '^[\s\v\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
           ) AS DOUBLE) AS number,
           if(field = 'precipitation', number * 25.4, (number - 32) * 5 / 9) AS metric
    FROM readings
), firsts AS (
    SELECT day, field, if(isfinite(number), round_even(metric * 10, 0) / 10 + 0, NULL) AS value
    FROM parsed WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, field ORDER BY line_no) = 1
)
SELECT day AS date, max(value) FILTER (field = 'min') AS min_temp_c, max(value) FILTER (field = 'max') AS max_temp_c,
       coalesce(max(value) FILTER (field = 'precipitation'), 0) AS precipitation_mm
FROM firsts GROUP BY day
