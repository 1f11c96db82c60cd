-- The selected review lines that become facts.
SELECT r.*, date_key
FROM select_reviews r
JOIN build_dim_date ON full_date = r.date
WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(stars)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1
