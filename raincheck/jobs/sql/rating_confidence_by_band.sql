SELECT temp_range, n AS num_reviews, mean AS average_rating, std_dev,
       mean - 1.96 * std_dev / sqrt(n) AS ci_low, mean + 1.96 * std_dev / sqrt(n) AS ci_high,
       (mean - other_mean) / nullif(sqrt(std_dev ^ 2 / n + other_error), 0) AS t_statistic
FROM (
    SELECT temp_range, count(own) AS n, avg(own) AS mean, stddev_samp(own) AS std_dev,
           avg(other) AS other_mean, var_samp(other) / count(other) AS other_error
    FROM (
        SELECT b.temp_range, CASE WHEN f.temp_range = b.temp_range THEN rating END AS own,
               CASE WHEN f.temp_range <> b.temp_range THEN rating END AS other
        FROM rating_by_temperature b JOIN facts_with_days f ON f.max_temp_c IS NOT NULL
    )
    GROUP BY temp_range
)
