SELECT had_precipitation, count(*) AS num_reviews, avg(rating) AS average_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM facts_with_days
GROUP BY had_precipitation
