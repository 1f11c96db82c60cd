SELECT category, count(DISTINCT business_id) AS businesses,
       count(DISTINCT business_id) FILTER (state = 'NV' AND plain_city = 'reno') AS target_businesses,
       regexp_matches(category, '(?i)restaurant|food') AS matches_pattern
FROM (
    SELECT *, regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS category
    FROM (SELECT *, unnest(string_split(flat_categories, ',')) AS piece FROM first_listings)
)
WHERE category <> ''
GROUP BY category
