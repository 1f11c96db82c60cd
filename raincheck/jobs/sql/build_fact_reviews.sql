SELECT row_number() OVER (ORDER BY line_no) AS review_fact_key, review_id, date_key, restaurant_key,
       user_key, stars AS rating
FROM fact_lines
JOIN build_dim_restaurant USING (business_id)
JOIN build_dim_user USING (user_id)
