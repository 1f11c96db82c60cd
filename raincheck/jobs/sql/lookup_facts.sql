SELECT lookup, review_id, full_date, business_id, user_id, rating
FROM (
    SELECT 'date' AS lookup, * FROM facts_with_days WHERE full_date BETWEEN '2020-02-01' AND '2020-03-31'
    UNION ALL
    SELECT 'restaurant', * FROM facts_with_days
    WHERE business_id = (SELECT business_id FROM facts_with_days GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL
    SELECT 'user', * FROM facts_with_days
    WHERE user_id = (SELECT user_id FROM facts_with_days GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
)
