SELECT CASE WHEN p.line_no IS NULL THEN 'no_row'
            WHEN p.precipitation_mm IS NOT NULL THEN if(had_precipitation, 'wet', 'dry')
            WHEN regexp_full_match(precipitation, '(?i)[\s\v\x85\pZ]*t(race)?[\s\v\x85\pZ]*') THEN 'trace'
            ELSE 'unreadable' END AS status,
       count(DISTINCT date_key) AS days, count(rating) AS num_reviews, avg(rating) AS average_rating
FROM build_dim_date
LEFT JOIN build_fact_reviews USING (date_key)
LEFT JOIN (
    SELECT * FROM precipitation_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY day)
) p ON p.day = full_date
GROUP BY 1
