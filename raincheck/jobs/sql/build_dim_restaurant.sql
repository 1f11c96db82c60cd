SELECT row_number() OVER (ORDER BY line_no) AS restaurant_key, business_id, name,
       flat_categories AS categories, city, state, postal_code, latitude, longitude,
       stars AS business_stars, review_count AS business_review_count
FROM described_businesses
WHERE line_no IN (SELECT min(line_no) FROM select_businesses WHERE business_id IS NOT NULL GROUP BY business_id)
