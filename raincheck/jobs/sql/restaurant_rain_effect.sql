SELECT r.business_id, name,
       count(*) FILTER (had_precipitation) AS wet_reviews, count(*) FILTER (NOT had_precipitation) AS dry_reviews,
       avg(rating) FILTER (had_precipitation) AS wet_average,
       avg(rating) FILTER (NOT had_precipitation) AS dry_average,
       wet_average - dry_average AS difference
FROM build_dim_restaurant r
LEFT JOIN facts_with_days USING (restaurant_key)
GROUP BY 1, 2
