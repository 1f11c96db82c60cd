SELECT coalesce(b.state, '') AS state, coalesce(plain_city, '') AS city,
       count(DISTINCT b.business_id) AS businesses,
       count(DISTINCT b.business_id) FILTER (is_restaurant) AS restaurants,
       count(review_id) AS num_reviews, count(DISTINCT user_id) AS reviewers,
       min(date) AS first_day, max(date) AS last_day
FROM first_listings b
LEFT JOIN clean_reviews r ON r.business_id = b.business_id AND is_restaurant
GROUP BY 1, 2
