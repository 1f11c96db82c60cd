SELECT business_id, date_trunc('week', date)::DATE AS week_start, count(*) FILTER (NOT late) AS num_reviews,
       avg(rating) FILTER (NOT late) AS average_rating, count(*) FILTER (late) AS late_reviews
FROM (SELECT *, coalesce(received_at::DATE - date > 7, false) AS late FROM clean_reviews)
GROUP BY ALL
