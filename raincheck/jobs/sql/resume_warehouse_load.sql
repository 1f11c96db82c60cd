SELECT table_name, count(own_key) AS row_count, count(DISTINCT natural_key) AS natural_keys,
       min(own_key) AS min_key, max(own_key) AS max_key
FROM (VALUES ('dim_date'), ('dim_restaurant'), ('dim_user'), ('fact_reviews')) AS names(table_name)
LEFT JOIN (
    SELECT * FROM (
        SELECT 'dim_date' AS table_name, date_key AS own_key, full_date::VARCHAR AS natural_key FROM build_dim_date
        UNION ALL SELECT 'dim_restaurant', restaurant_key, business_id FROM build_dim_restaurant
        UNION ALL SELECT 'dim_user', user_key, user_id FROM build_dim_user
        UNION ALL SELECT 'fact_reviews', review_fact_key, review_id FROM build_fact_reviews
    )
    WHERE EXISTS (SELECT 1 FROM build_fact_reviews)
) USING (table_name)
GROUP BY table_name
