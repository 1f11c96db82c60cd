SELECT is_weekend, had_precipitation, count(*) AS num_reviews, avg(rating) AS average_rating
FROM facts_with_days
GROUP BY ALL
ORDER BY ALL
