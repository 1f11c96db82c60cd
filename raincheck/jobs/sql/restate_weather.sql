SELECT *
FROM (
    SELECT d.date_key, d.min_temp_c AS old_min_temp_c, t.min_temp_c AS new_min_temp_c,
           d.max_temp_c AS old_max_temp_c, t.max_temp_c AS new_max_temp_c,
           d.precipitation_mm AS old_precipitation_mm, coalesce(p.precipitation_mm, 0) AS new_precipitation_mm,
           had_precipitation <> (new_precipitation_mm > 0) AS flag_changed,
           (SELECT count(*) FROM build_fact_reviews f WHERE f.date_key = d.date_key) AS num_reviews
    FROM build_dim_date d
    LEFT JOIN (
        SELECT * FROM temperature_lines QUALIFY line_no = max(line_no) OVER (PARTITION BY day)
    ) t ON t.day = full_date
    LEFT JOIN (
        SELECT * FROM precipitation_lines QUALIFY line_no = max(line_no) OVER (PARTITION BY day)
    ) p ON p.day = full_date
)
WHERE EXISTS (SELECT 1 FROM build_fact_reviews)
  AND (old_min_temp_c IS DISTINCT FROM new_min_temp_c OR old_max_temp_c IS DISTINCT FROM new_max_temp_c
       OR old_precipitation_mm <> new_precipitation_mm)
