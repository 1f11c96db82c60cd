WITH months AS (
    SELECT *
    FROM (
        SELECT year, month, count(*) AS days, count(*) FILTER (had_precipitation) AS wet_days,
               sum(precipitation_mm) AS precipitation_mm
        FROM build_dim_date
        GROUP BY ALL
    )
    JOIN (
        SELECT year, month, count(rating) AS num_reviews, avg(rating) AS average_rating
        FROM build_dim_date LEFT JOIN build_fact_reviews USING (date_key)
        GROUP BY ALL
    ) USING (year, month)
)
SELECT m.*, m.average_rating - earlier.average_rating AS year_change
FROM months m
LEFT JOIN months earlier ON earlier.year = m.year - 1 AND earlier.month = m.month
