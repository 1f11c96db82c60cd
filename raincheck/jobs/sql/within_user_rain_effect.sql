SELECT count(d) AS reviewers, count(*) FILTER (d > 0) AS higher_when_wet, count(*) FILTER (d < 0) AS lower_when_wet,
       avg(d) AS mean_difference, stddev_samp(d) / sqrt(count(d)) AS std_error
FROM (
    SELECT avg(rating) FILTER (had_precipitation) - avg(rating) FILTER (NOT had_precipitation) AS d
    FROM facts_with_days
    GROUP BY user_key
)
