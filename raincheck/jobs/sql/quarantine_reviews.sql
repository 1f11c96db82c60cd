SELECT r.line_no, reason, CASE WHEN reason = 'repeated_id' THEN f.line_no END AS kept_line_no,
       r.review_id, r.user_id, r.business_id, r.stars, r.date
FROM (
    SELECT *,
           CASE WHEN (business_id IN (SELECT business_id FROM businesses)) IS NOT TRUE THEN 'unknown_business'
                WHEN (business_id IN (SELECT business_id FROM select_businesses)) IS NOT TRUE THEN 'not_selected'
                WHEN day IS NULL THEN 'bad_date'
                WHEN day NOT IN (SELECT full_date FROM build_dim_date) THEN 'outside_range'
                WHEN NOT complete THEN 'missing_value'
                ELSE 'repeated_id' END AS reason
    FROM dated_reviews ANTI JOIN fact_lines USING (line_no)
) r
LEFT JOIN fact_lines f ON f.review_id = r.review_id
