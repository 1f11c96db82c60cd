WITH ordered AS (
    SELECT date_key, max_temp_c, rating, row_number() OVER (ORDER BY max_temp_c) AS place, count(*) OVER () AS n
    FROM facts_with_days WHERE max_temp_c IS NOT NULL
), limits AS (
    SELECT DISTINCT max_temp_c AS celsius FROM ordered WHERE place - 1 IN (n // 5, 2 * n // 5, 3 * n // 5, 4 * n // 5)
), banded AS (
    SELECT *,
           (SELECT 1 + count(*) FROM limits WHERE celsius <= max_temp_c)::INT AS band,
           (SELECT max(celsius) FROM limits WHERE celsius <= max_temp_c) AS lower_c,
           (SELECT min(celsius) FROM limits WHERE celsius > max_temp_c) AS upper_c
    FROM ordered
)
SELECT band, lower_c, upper_c, count(DISTINCT date_key) AS num_days, count(*) AS num_reviews,
       avg(rating) AS average_rating
FROM banded GROUP BY ALL
