-- The parsed review lines with their day, null if the date is invalid, and whether they are complete.
SELECT *,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             AND date >= '0001' THEN try_cast(date[:10] AS DATE) END AS day,
       review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
           AND coalesce(isfinite(stars), false) AS complete
FROM read_review_jsonl
