SELECT file_name, records, has_state, has_city, has_categories,
       CASE WHEN NOT (has_state AND has_city) THEN 'refused'
            WHEN has_categories THEN 'ok' ELSE 'no_category_filter' END AS verdict,
       CASE verdict WHEN 'refused' THEN 0 WHEN 'ok' THEN in_category ELSE in_place END AS selected
FROM (
    SELECT file_name, count(*) FILTER (NOT malformed) AS records, count(state) > 0 AS has_state,
           count(city) > 0 AS has_city, count(categories) > 0 AS has_categories,
           count(*) FILTER (is_local) AS in_place,
           count(*) FILTER (is_local AND regexp_matches(categories, '(?i)restaurant|food')) AS in_category
    FROM (
        SELECT *, state = 'NV'
               AND lower(regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) = 'reno' AS is_local
        FROM business_lines LEFT JOIN read_business_jsonl USING (line_no, file_name)
    )
    GROUP BY file_name
)
