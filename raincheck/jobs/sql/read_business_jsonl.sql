WITH documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN line END AS j
    FROM business_lines
    WHERE NOT regexp_full_match(line, '[\s\v\x85\pZ]*')
), judged AS (
    SELECT line_no, file_name,
           CASE WHEN json_type(j) = 'OBJECT'
                 AND list_has_all(['VARCHAR', 'NULL'],
                                  json_type(j, ['business_id', 'name', 'city', 'state', 'postal_code']))
                 AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                                  json_type(j, ['latitude', 'longitude', 'stars']))
                 AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(j, ['review_count']))
                 AND ((j ->> 'review_count') IS NULL OR try_cast(j ->> 'review_count' AS BIGINT) IS NOT NULL)
                 AND list_has_all(['VARCHAR', 'ARRAY', 'NULL'], json_type(j, ['categories']))
                 AND list_has_all(['VARCHAR'], json_type(j, '$.categories[*]'))
                THEN j END AS record
    FROM documents
)
SELECT line_no, file_name, record IS NULL AS malformed,
       record ->> 'business_id' AS business_id, record ->> 'name' AS name,
       CASE WHEN json_type(record, 'categories') = 'VARCHAR' THEN record ->> 'categories'
            WHEN json_array_length(record, 'categories') > 0
                THEN array_to_string(json_extract_string(record, '$.categories[*]'), ', ') END AS categories,
       record ->> 'city' AS city, record ->> 'state' AS state, record ->> 'postal_code' AS postal_code,
       (record ->> 'latitude')::DOUBLE AS latitude, (record ->> 'longitude')::DOUBLE AS longitude,
       (record ->> 'stars')::DOUBLE AS stars, (record ->> 'review_count')::BIGINT AS review_count
FROM judged
