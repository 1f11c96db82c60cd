SELECT day AS date, min_temp_c, max_temp_c, coalesce(precipitation_mm, 0) AS precipitation_mm
FROM (
    SELECT * FROM temperature_lines WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY line_no) = 1
) t
FULL JOIN (
    SELECT * FROM precipitation_lines WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY line_no) = 1
) p USING (day)
