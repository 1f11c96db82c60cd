SELECT line_no, review_id, user_id, business_id, stars, day AS date
FROM dated_reviews
WHERE day IS NOT NULL AND business_id IN (SELECT business_id FROM select_businesses)
