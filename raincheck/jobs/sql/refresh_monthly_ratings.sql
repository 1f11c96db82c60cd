SELECT business_id, date_trunc('month', date)::DATE AS month_start, count(*) AS num_reviews,
       avg(rating) AS average_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       count(DISTINCT coalesce(year(received_at)::VARCHAR, ''))::INT AS loads
FROM clean_reviews
GROUP BY ALL
