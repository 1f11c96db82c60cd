SELECT 'reviews' AS source, line_no, NULL::VARCHAR AS file_name, review_id, user_id, business_id, stars, date,
       received_at
FROM reviews
UNION ALL
SELECT 'review_lines', line_no, file_name, review_id, user_id, business_id, stars, date, NULL
FROM read_review_jsonl
WHERE NOT malformed
