SELECT l.line_no, l.file_name,
       CASE WHEN l.malformed THEN 'malformed' WHEN NOT l.complete THEN 'missing_value'
            WHEN l.day IS NULL THEN 'bad_date' ELSE 'stored' END AS outcome,
       s.review_id, s.user_id, s.business_id, s.stars AS rating, s.day AS date
FROM dated_deliveries l
LEFT JOIN dated_deliveries s ON s.line_no = l.line_no AND s.complete AND s.day IS NOT NULL
