SELECT source, file_name, count(*) AS total_lines, count(*) FILTER (malformed IS NULL) AS blank_lines,
       count(*) FILTER (malformed) AS malformed_lines, min(place) FILTER (malformed) AS first_bad_line,
       coalesce(NOT bool_or(malformed), false) AS accepted
FROM (
    SELECT *, row_number() OVER (PARTITION BY source, file_name ORDER BY line_no) AS place
    FROM (
        SELECT 'review_lines' AS source, file_name, line_no, malformed
        FROM review_lines LEFT JOIN read_review_jsonl USING (line_no, file_name)
        UNION ALL
        SELECT 'business_lines', file_name, line_no, malformed
        FROM business_lines LEFT JOIN read_business_jsonl USING (line_no, file_name)
    )
)
GROUP BY source, file_name
