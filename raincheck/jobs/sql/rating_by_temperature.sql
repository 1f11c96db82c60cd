SELECT temp_range, count(*) AS num_reviews, avg(rating) AS average_rating
FROM facts_with_days
WHERE max_temp_c IS NOT NULL
GROUP BY temp_range
ORDER BY min(max_temp_c)
