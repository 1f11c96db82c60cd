SELECT year, count(*) AS strata, sum(wet)::BIGINT AS wet_reviews, sum(dry)::BIGINT AS dry_reviews,
       sum(gap * wet * dry / (wet + dry)) / sum(wet * dry / (wet + dry)) AS difference
FROM (
    SELECT year, count(*) FILTER (had_precipitation) AS wet, count(*) FILTER (NOT had_precipitation) AS dry,
           avg(rating) FILTER (had_precipitation) - avg(rating) FILTER (NOT had_precipitation) AS gap
    FROM facts_with_days
    GROUP BY restaurant_key, year, month, is_weekend
)
WHERE wet > 0 AND dry > 0
GROUP BY year
