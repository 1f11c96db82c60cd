SELECT business_id, review_count AS business_review_count, stars AS business_stars,
       count(rating) AS num_reviews, avg(rating) AS average_rating, count(rating) - review_count AS count_gap,
       CASE WHEN isfinite(stars) THEN avg(rating) - stars END AS stars_gap
FROM first_listings
LEFT JOIN clean_reviews USING (business_id)
GROUP BY business_id, review_count, stars
