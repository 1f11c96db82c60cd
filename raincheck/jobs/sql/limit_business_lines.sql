SELECT * FROM select_businesses
WHERE line_no IN (SELECT line_no FROM businesses ORDER BY line_no LIMIT 500)
