SELECT review_id, restaurant_key, date_key, rating, max_temp_c, had_precipitation,
       count(*) OVER recent AS baseline_reviews, avg(rating) OVER recent AS baseline_rating,
       rating - baseline_rating AS deviation
FROM facts_with_days
WINDOW recent AS (
    PARTITION BY restaurant_key ORDER BY full_date
    RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
