WITH accepted AS (
    SELECT line_no, review_id, date_key, restaurant_key, user_id, stars
    FROM dated_deliveries l
    JOIN build_dim_restaurant USING (business_id)
    JOIN build_dim_date ON full_date = l.day
    WHERE complete AND review_id NOT IN (SELECT review_id FROM build_fact_reviews)
      AND EXISTS (SELECT 1 FROM build_fact_reviews)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1
), users AS (
    SELECT user_key, user_id FROM build_dim_user
    UNION ALL
    SELECT (SELECT count(*) FROM build_dim_user) + row_number() OVER (ORDER BY min(line_no)), user_id
    FROM accepted
    WHERE user_id NOT IN (SELECT user_id FROM build_dim_user)
    GROUP BY user_id
)
SELECT f.*, user_id, false AS appended FROM build_fact_reviews f JOIN users USING (user_key)
UNION ALL
SELECT (SELECT count(*) FROM build_fact_reviews) + row_number() OVER (ORDER BY line_no),
       review_id, date_key, restaurant_key, user_key, stars, user_id, true
FROM accepted JOIN users USING (user_id)
