-- The date dimension with each day's temperature band.
SELECT *,
       CASE WHEN max_temp_c IS NULL THEN 'Unknown Temp'
            WHEN max_temp_c < 5 THEN 'Very Cold (<5 C)'
            WHEN max_temp_c < 15 THEN 'Cold (5-15 C)'
            WHEN max_temp_c < 25 THEN 'Mild (15-25 C)'
            WHEN max_temp_c < 35 THEN 'Warm (25-35 C)'
            ELSE 'Hot (>=35 C)' END AS temp_range
FROM build_dim_date
