-- Each station's first reading of a field and day.
SELECT * FROM station_readings
WHERE station_id IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, day, field ORDER BY line_no) = 1
