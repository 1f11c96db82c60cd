SELECT state, city, temp_range, had_precipitation, isodow(date) >= 6 AS is_weekend, count(*) AS num_reviews,
       count(DISTINCT business_id) AS restaurants, avg(rating) AS average_rating
FROM build_local_weather_facts
WHERE had_precipitation IS NOT NULL
GROUP BY ALL
