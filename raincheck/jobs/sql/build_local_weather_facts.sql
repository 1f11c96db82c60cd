SELECT review_id, business_id, user_id, r.date, rating, coalesce(b.state, '') AS state,
       coalesce(plain_city, '') AS city, n.station_id, max_temp_c, precipitation_mm,
       precipitation_mm > 0 AS had_precipitation,
       CASE WHEN max_temp_c IS NULL THEN 'Unknown Temp'
            WHEN max_temp_c < 5 THEN 'Very Cold (<5 C)'
            WHEN max_temp_c < 15 THEN 'Cold (5-15 C)'
            WHEN max_temp_c < 25 THEN 'Mild (15-25 C)'
            WHEN max_temp_c < 35 THEN 'Warm (25-35 C)'
            ELSE 'Hot (>=35 C)' END AS temp_range
FROM clean_reviews r
JOIN first_listings b USING (business_id)
JOIN nearest_station n USING (business_id)
LEFT JOIN clean_station_weather w ON w.station_id = n.station_id AND w.date = r.date
WHERE is_restaurant
