SELECT temp_range, had_precipitation, count(*) AS days, sum(n)::BIGINT AS num_reviews,
       avg(n) AS reviews_per_day, median(n) AS median_per_day
FROM (
    SELECT date_key, temp_range, had_precipitation, count(rating) AS n
    FROM banded_days LEFT JOIN build_fact_reviews USING (date_key)
    GROUP BY ALL
)
GROUP BY ALL
