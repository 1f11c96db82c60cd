SELECT state, city, temp_range,
       (row_number() OVER (
           PARTITION BY state, city, temp_range ORDER BY avg(rating) DESC, count(*) DESC, business_id
       ))::INT AS position,
       business_id, count(*) AS num_reviews, avg(rating) AS average_rating
FROM build_local_weather_facts
WHERE max_temp_c IS NOT NULL
GROUP BY state, city, temp_range, business_id
HAVING count(*) >= 5
QUALIFY position <= 10
