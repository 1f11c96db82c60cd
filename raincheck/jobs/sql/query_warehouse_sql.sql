SELECT year, quarter, coalesce(r.postal_code, '') AS postal_code, count(*) AS num_reviews,
       count(*) FILTER (had_precipitation) AS wet_reviews, count(DISTINCT restaurant_key) AS restaurants,
       count(DISTINCT user_key) AS reviewers, avg(rating) AS average_rating
FROM facts_with_days
JOIN build_dim_restaurant r USING (restaurant_key)
GROUP BY 1, 2, 3
