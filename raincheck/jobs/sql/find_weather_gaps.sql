SELECT station_id, field, previous + 1 AS gap_start, day - 1 AS gap_end, (day - previous - 1)::INT AS days
FROM (
    SELECT *, lag(day) OVER (PARTITION BY station_id, field ORDER BY day) AS previous
    FROM first_station_readings
    WHERE value IS NOT NULL
)
WHERE day - previous > 1
