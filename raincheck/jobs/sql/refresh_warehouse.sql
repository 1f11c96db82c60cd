WITH candidates AS (
    SELECT * FROM (
        SELECT 'backlog' AS origin, line_no, review_id, user_id, business_id, stars, day, complete FROM dated_reviews
        UNION ALL
        SELECT 'delivery', line_no, review_id, user_id, business_id, stars, day, complete FROM dated_deliveries
    ) SEMI JOIN upsert_dim_restaurant USING (business_id)
), weather AS (
    SELECT * FROM clean_weather
    UNION ALL
    SELECT * FROM later_weather
    WHERE date NOT BETWEEN (SELECT weather_start FROM date_overlap) AND (SELECT weather_end FROM date_overlap)
), accepted AS (
    SELECT *, (SELECT count(*) FROM build_fact_reviews) + row_number() OVER (ORDER BY origin, line_no) AS fact_key
    FROM (
        SELECT * FROM candidates
        WHERE complete AND review_id NOT IN (SELECT review_id FROM build_fact_reviews)
          AND day BETWEEN (SELECT min(date) FROM weather) AND (SELECT max(date) FROM weather)
          AND EXISTS (SELECT 1 FROM build_fact_reviews)
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY origin, line_no) = 1
    )
), users AS (
    SELECT user_key, user_id FROM build_dim_user
    UNION ALL
    SELECT (SELECT count(*) FROM build_dim_user) + row_number() OVER (ORDER BY min(fact_key)), user_id
    FROM accepted ANTI JOIN build_dim_user USING (user_id)
    GROUP BY user_id
), facts AS (
    SELECT review_fact_key, review_id, rating, business_id, user_id, full_date, 'initial' AS origin FROM build_warehouse
    UNION ALL
    SELECT fact_key, review_id, stars, business_id, user_id, day, origin FROM accepted
)
SELECT review_fact_key, review_id, strftime(full_date, '%Y%m%d')::INT AS date_key, restaurant_key, user_key, rating,
       business_id, user_id, full_date, isodow(full_date) >= 6 AS is_weekend, max_temp_c, min_temp_c,
       coalesce(w.precipitation_mm, 0) AS precipitation_mm, coalesce(w.precipitation_mm, 0) > 0 AS had_precipitation,
       name, origin
FROM facts
JOIN upsert_dim_restaurant USING (business_id)
JOIN users USING (user_id)
LEFT JOIN weather w ON w.date = full_date
