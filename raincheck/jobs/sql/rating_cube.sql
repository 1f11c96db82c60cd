SELECT coalesce(y, 'all') AS year, coalesce(d, 'all') AS day_type, coalesce(r, 'all') AS rain,
       coalesce(t, 'all') AS temp_range, count(*) AS num_reviews, count(DISTINCT user_key) AS reviewers,
       avg(rating) AS average_rating
FROM (
    SELECT year::VARCHAR AS y, if(is_weekend, 'weekend', 'weekday') AS d,
           if(had_precipitation, 'wet', 'dry') AS r, temp_range AS t, user_key, rating
    FROM facts_with_days
)
GROUP BY CUBE (y, d, r, t)
HAVING count(*) > 0
