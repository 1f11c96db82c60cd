WITH newest AS (
    SELECT line_no, business_id, name, categories, city, state, postal_code, latitude, longitude,
           stars AS business_stars, review_count AS business_review_count
    FROM read_business_jsonl
    WHERE business_id IS NOT NULL AND state = 'NV' AND regexp_matches(categories, '(?i)restaurant|food')
      AND lower(regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) = 'reno'
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1
), differing AS (
    SELECT * EXCLUDE (line_no) FROM newest
    EXCEPT SELECT * EXCLUDE (restaurant_key) FROM build_dim_restaurant
)
SELECT *, 'unchanged' AS change FROM build_dim_restaurant ANTI JOIN differing USING (business_id)
UNION ALL
SELECT restaurant_key, d.*, 'updated' FROM differing d JOIN build_dim_restaurant USING (business_id)
UNION ALL
SELECT (SELECT count(*) FROM build_dim_restaurant) + row_number() OVER (ORDER BY line_no),
       * EXCLUDE (line_no), 'inserted'
FROM newest ANTI JOIN build_dim_restaurant USING (business_id)
