SELECT field, coalesce(regexp_replace(reading, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS token,
       count(*) AS row_count, count(DISTINCT station_id) AS stations, min(line_no) AS first_line_no
FROM station_readings
WHERE value IS NULL
GROUP BY ALL
