-- The raw businesses with their city normalised and their categories flattened and tested.
SELECT *,
       lower(regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS plain_city,
       coalesce(regexp_matches(categories, '(?i)restaurant|food'), false) AS is_restaurant,
       CASE WHEN NOT json_valid(categories) OR regexp_matches(categories, ',\s*\]\s*$') THEN categories
            WHEN json_type(categories) <> 'ARRAY' THEN categories
            WHEN json_array_length(categories) = 0 THEN NULL
            WHEN list_distinct(json_type(categories, '$[*]')) = ['VARCHAR']
                THEN array_to_string(json_extract_string(categories, '$[*]'), ', ')
            ELSE categories END AS flat_categories
FROM businesses
