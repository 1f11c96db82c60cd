WITH new_days AS (
    SELECT unnest(generate_series(
        greatest(review_start, least(weather_start, (SELECT min(date) FROM later_weather))),
        least(review_end, greatest(weather_end, (SELECT max(date) FROM later_weather))),
        INTERVAL 1 DAY
    ))::DATE AS d
    FROM date_overlap
    EXCEPT SELECT full_date FROM build_dim_date
), days AS (
    SELECT *, false AS added FROM build_dim_date
    UNION ALL
    SELECT strftime(d, '%Y%m%d')::INT, d, year(d)::INT, month(d)::INT, day(d)::INT, (isodow(d) - 1)::INT, dayname(d),
           monthname(d), quarter(d)::INT, isodow(d) >= 6, max_temp_c, min_temp_c, coalesce(precipitation_mm, 0),
           coalesce(precipitation_mm, 0) > 0, true
    FROM new_days LEFT JOIN later_weather w ON w.date = d
), recovered AS (
    SELECT line_no, strftime(d, '%Y%m%d')::INT AS date_key, stars
    FROM select_reviews r JOIN new_days ON r.date = d
    WHERE review_id NOT IN (SELECT review_id FROM build_fact_reviews) AND user_id IS NOT NULL AND isfinite(stars)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1
), facts AS (
    SELECT review_fact_key, date_key, rating FROM build_fact_reviews
    UNION ALL
    SELECT (SELECT count(*) FROM build_fact_reviews) + row_number() OVER (ORDER BY line_no), date_key, stars
    FROM recovered
)
SELECT days.*, count(rating) AS num_reviews, avg(rating) AS average_rating, min(review_fact_key) AS min_fact_key,
       max(review_fact_key) AS max_fact_key
FROM days LEFT JOIN facts USING (date_key)
WHERE EXISTS (SELECT 1 FROM build_fact_reviews)
GROUP BY ALL
