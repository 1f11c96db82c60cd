SELECT * EXCLUDE (has_overlap),
       CASE WHEN has_overlap THEN greatest(review_start, weather_start) END AS start_date,
       CASE WHEN has_overlap THEN least(review_end, weather_end) END AS end_date,
       has_overlap
FROM (
    SELECT *, coalesce(review_start <= weather_end AND weather_start <= review_end, false) AS has_overlap
    FROM (SELECT min(date) AS review_start, max(date) AS review_end FROM select_reviews),
         (SELECT min(date) AS weather_start, max(date) AS weather_end FROM clean_weather)
)
