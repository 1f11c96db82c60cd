SELECT * FROM select_reviews
WHERE line_no IN (SELECT line_no FROM reviews ORDER BY line_no LIMIT 100000)
