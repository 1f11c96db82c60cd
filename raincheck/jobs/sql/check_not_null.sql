SELECT table_name, column_name, count(line_no) AS total_rows, count(*) FILTER (missing) AS null_rows,
       min(line_no) FILTER (missing) AS first_line_no
FROM (
    VALUES (1, 'businesses', 'business_id'), (2, 'reviews', 'review_id'), (3, 'reviews', 'user_id'),
           (4, 'reviews', 'business_id'), (5, 'reviews', 'stars'), (6, 'reviews', 'date'),
           (7, 'daily_temperature', 'date'), (8, 'daily_precipitation', 'date')
) AS checks(id, table_name, column_name)
LEFT JOIN (
    SELECT 1 AS id, line_no, business_id IS NULL AS missing FROM businesses
    UNION ALL SELECT 2, line_no, review_id IS NULL FROM reviews
    UNION ALL SELECT 3, line_no, user_id IS NULL FROM reviews
    UNION ALL SELECT 4, line_no, business_id IS NULL FROM reviews
    UNION ALL SELECT 5, line_no, stars IS NULL OR NOT isfinite(stars) FROM reviews
    UNION ALL SELECT 6, line_no, date IS NULL FROM reviews
    UNION ALL SELECT 7, line_no, date IS NULL FROM daily_temperature
    UNION ALL SELECT 8, line_no, date IS NULL FROM daily_precipitation
) USING (id)
GROUP BY ALL
