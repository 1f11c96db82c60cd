WITH candidates AS (
    SELECT * FROM select_reviews WHERE date IN (SELECT full_date FROM build_dim_date)
), report AS (
    SELECT 'dim_date' AS table_name, count(*) AS candidate_rows, 0::BIGINT AS null_rows,
           count(*) FILTER (full_date IN (
               SELECT day FROM temperature_lines GROUP BY day HAVING count(*) > 1
               UNION SELECT day FROM precipitation_lines GROUP BY day HAVING count(*) > 1
           )) AS repeated_keys
    FROM build_dim_date
    UNION ALL
    SELECT 'dim_restaurant', count(*), count(*) - count(business_id), count(DISTINCT business_id) FILTER (copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY business_id) AS copies FROM select_businesses)
    UNION ALL
    SELECT 'dim_user', count(*), count(*) - count(user_id), 0 FROM (SELECT DISTINCT user_id FROM select_reviews)
    UNION ALL
    SELECT 'fact_reviews', count(*),
           count(*) FILTER (review_id IS NULL OR user_id IS NULL OR stars IS NULL OR NOT isfinite(stars)),
           count(DISTINCT review_id) FILTER (copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY review_id) AS copies FROM candidates)
)
SELECT *, if(bool_or(candidate_rows = 0 OR null_rows + repeated_keys > 0) OVER (), 0, candidate_rows) AS stored_rows
FROM report
