SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS versions,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM (
    SELECT 'reviews' AS table_name, review_id AS key_value, line_no,
           dense_rank() OVER (ORDER BY user_id, business_id, stars, date, text) AS content
    FROM reviews
    UNION ALL
    SELECT 'businesses', business_id, line_no, dense_rank() OVER (
        ORDER BY name, address, city, state, postal_code, latitude, longitude, stars, review_count, categories
    )
    FROM businesses
    UNION ALL
    SELECT 'daily_temperature', strftime(day, '%Y%m%d'), line_no, dense_rank() OVER (ORDER BY min, max)
    FROM temperature_lines
    UNION ALL
    SELECT 'daily_precipitation', strftime(day, '%Y%m%d'), line_no, dense_rank() OVER (ORDER BY precipitation)
    FROM precipitation_lines
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
