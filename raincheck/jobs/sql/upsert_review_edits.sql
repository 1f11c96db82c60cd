WITH old AS (
    SELECT review_id, user_id, business_id, rating, date FROM clean_reviews
), differing AS (
    (
        SELECT review_id, user_id, business_id, stars, day
        FROM dated_deliveries
        WHERE complete AND day IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) = 1
    )
    EXCEPT SELECT * FROM old
)
SELECT *, 'unchanged' AS change FROM old ANTI JOIN differing USING (review_id)
UNION ALL
SELECT *, if(review_id IN (SELECT review_id FROM old), 'updated', 'inserted') FROM differing
