SELECT relation, missing_value, count(*) AS review_rows, min(line_no) AS first_line_no
FROM (
    SELECT 'business' AS relation, business_id AS missing_value, line_no
    FROM reviews ANTI JOIN businesses USING (business_id)
    UNION ALL SELECT 'user', user_id, line_no FROM reviews ANTI JOIN reviewers USING (user_id)
    UNION ALL SELECT 'day', day::VARCHAR, line_no FROM dated_reviews ANTI JOIN clean_weather w ON w.date = day
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
