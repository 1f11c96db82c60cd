SELECT business_id, station_id, distance_km
FROM first_listings
LEFT JOIN (
    SELECT business_id, station_id,
           2 * 6371 * asin(sqrt(least(1, sin(radians(s.latitude - b.latitude) / 2) ^ 2
               + cos(radians(b.latitude)) * cos(radians(s.latitude))
               * sin(radians(s.longitude - b.longitude) / 2) ^ 2))) AS distance_km
    FROM first_listings b, stations s
    WHERE abs(b.latitude) <= 90 AND abs(b.longitude) <= 180 AND abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
      AND distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY distance_km, station_id) = 1
) USING (business_id)
