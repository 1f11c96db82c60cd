SELECT row_number() OVER (ORDER BY min(line_no)) AS user_key, user_id, 'N/A' AS name
FROM select_reviews
WHERE user_id IS NOT NULL
GROUP BY user_id
