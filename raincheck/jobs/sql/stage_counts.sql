SELECT *, row_count = 0 AS is_empty
FROM (
    SELECT 'weather_days' AS stage, 1 AS position, count(*) AS row_count FROM clean_weather
    UNION ALL SELECT 'businesses_read', 2, count(*) FROM businesses
    UNION ALL SELECT 'in_state', 3, count(*) FROM businesses WHERE state = 'NV'
    UNION ALL SELECT 'in_city', 4, count(*) FROM described_businesses WHERE state = 'NV' AND plain_city = 'reno'
    UNION ALL SELECT 'in_category', 5, count(*) FROM select_businesses
    UNION ALL SELECT 'reviews_read', 6, count(*) FROM reviews
    UNION ALL SELECT 'reviews_selected', 7, count(*) FROM select_reviews
    UNION ALL SELECT 'reviews_in_range', 8, count(*) FROM select_reviews JOIN build_dim_date ON full_date = date
    UNION ALL SELECT 'dim_date', 9, count(*) FROM build_dim_date
    UNION ALL SELECT 'dim_restaurant', 10, count(*) FROM build_dim_restaurant
    UNION ALL SELECT 'dim_user', 11, count(*) FROM build_dim_user
    UNION ALL SELECT 'fact_reviews', 12, count(*) FROM build_fact_reviews
)
