WITH documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN line END AS j
    FROM review_lines
    WHERE NOT regexp_full_match(line, '[\s\v\x85\pZ]*')
), judged AS (
    SELECT line_no, file_name,
           CASE WHEN json_type(j) = 'OBJECT'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(j, ['review_id', 'user_id', 'business_id', 'date']))
                 AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(j, ['stars']))
                THEN j END AS record
    FROM documents
)
SELECT line_no, file_name, record IS NULL AS malformed,
       record ->> 'review_id' AS review_id, record ->> 'user_id' AS user_id,
       record ->> 'business_id' AS business_id, (record ->> 'stars')::DOUBLE AS stars, record ->> 'date' AS date
FROM judged
