SELECT review_id, line_no, user_id, business_id, stars AS rating, day AS date, received_at
FROM dated_reviews
WHERE complete AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1
