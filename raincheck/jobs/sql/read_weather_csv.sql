WITH split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM weather_lines
), headers AS (
    SELECT file_name, [regexp_replace(f, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR f IN fields] AS names
    FROM split
    WHERE is_header
)
SELECT line_no, file_name, station_id,
       nullif(fields[list_position(names, 'date')], '') AS date,
       nullif(fields[list_position(names, 'min')], '') AS min,
       nullif(fields[list_position(names, 'max')], '') AS max,
       nullif(fields[list_position(names, 'precipitation')], '') AS precipitation
FROM split
JOIN headers USING (file_name)
WHERE NOT is_header AND len(fields) <= len(names) AND NOT regexp_full_match(line, '[\s\v\x85\pZ]*')
  AND (list_has_all(names, ['date', 'precipitation']) OR list_has_all(names, ['date', 'min', 'max']))
