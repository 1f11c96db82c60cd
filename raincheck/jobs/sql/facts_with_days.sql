-- Each fact beside its day and its natural keys.
SELECT f.*, d.* EXCLUDE (date_key), business_id, user_id
FROM build_fact_reviews f
JOIN banded_days d USING (date_key)
JOIN build_dim_restaurant USING (restaurant_key)
JOIN build_dim_user USING (user_key)
