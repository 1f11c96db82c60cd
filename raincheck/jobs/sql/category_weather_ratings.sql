SELECT category, temp_range, had_precipitation, count(*) AS num_reviews,
       count(DISTINCT restaurant_key) AS restaurants, avg(rating) AS average_rating
FROM facts_with_days
JOIN (
    SELECT DISTINCT restaurant_key, lower(regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS category
    FROM (SELECT restaurant_key, unnest(string_split(categories, ',')) AS piece FROM build_dim_restaurant)
) USING (restaurant_key)
WHERE category <> ''
GROUP BY ALL
