SELECT review_fact_key, review_id, date_key, restaurant_key, user_key, rating, business_id, user_id,
       full_date, is_weekend, max_temp_c, min_temp_c, precipitation_mm, had_precipitation
FROM facts_with_days
