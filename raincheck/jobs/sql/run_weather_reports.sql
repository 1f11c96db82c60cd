SELECT 'precipitation' AS report, if(had_precipitation, 'wet', 'dry') AS group_label,
       num_reviews, average_rating, min_rating, max_rating
FROM rating_by_precipitation
UNION ALL
SELECT 'temperature', temp_range, num_reviews, average_rating, NULL, NULL FROM rating_by_temperature
UNION ALL
SELECT 'weekend_precipitation', if(is_weekend, 'weekend_', 'weekday_') || if(had_precipitation, 'wet', 'dry'),
       num_reviews, average_rating, NULL, NULL
FROM rating_by_weekend_precipitation
