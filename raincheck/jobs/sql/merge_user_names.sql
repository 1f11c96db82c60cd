SELECT user_key, u.user_id,
       coalesce(min(nullif(regexp_replace(r.name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')), 'N/A') AS name,
       count(r.user_id) > 0 AS matched
FROM build_dim_user u
LEFT JOIN reviewers r ON r.user_id = u.user_id
GROUP BY 1, 2
