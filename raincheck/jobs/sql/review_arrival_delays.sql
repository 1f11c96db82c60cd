SELECT grace_days,
       count(*) FILTER (NOT late) AS on_time_reviews, avg(rating) FILTER (NOT late) AS on_time_rating,
       count(*) FILTER (late) AS late_reviews, avg(rating) FILTER (late) AS late_rating
FROM (
    SELECT *, coalesce(received_at::DATE - date > grace_days, false) AS late
    FROM (SELECT *, unnest([0, 1, 7, 14, 30, 60, 90]) AS grace_days FROM clean_reviews)
)
GROUP BY grace_days
