SELECT review_id, count(*) AS batch_rows, min(line_no) AS first_line_no, review_fact_key AS stored_fact_key,
       count(DISTINCT stars) FILTER (isfinite(stars)) > 1
           OR count(*) FILTER (isfinite(stars) AND stars <> rating) > 0 AS rating_differs
FROM read_review_jsonl
LEFT JOIN build_fact_reviews USING (review_id)
WHERE review_id IS NOT NULL
GROUP BY review_id, review_fact_key
HAVING count(*) > 1 OR review_fact_key IS NOT NULL
