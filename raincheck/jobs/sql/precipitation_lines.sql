-- The single precipitation series with its day parsed and its readings in millimetres.
SELECT line_no, precipitation,
       CASE WHEN regexp_full_match(d, '\d{8}') AND d >= '0001' THEN try_strptime(d, '%Y%m%d')::DATE END AS day,
       if(isfinite(inches), round_even(inches * 25.4 * 10, 0) / 10 + 0, NULL) AS precipitation_mm
FROM (
    SELECT *,
           regexp_replace(date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS d,
           try_cast(regexp_extract(
               precipitation, '^[\s\v\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
           ) AS DOUBLE) AS inches
    FROM daily_precipitation
)
