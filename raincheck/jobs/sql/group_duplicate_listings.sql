WITH RECURSIVE placed AS (
    SELECT *, lower(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS label
    FROM first_listings
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), links AS (
    SELECT a.business_id AS source, b.business_id AS target
    FROM placed a JOIN placed b ON a.label = b.label AND a.label <> ''
    WHERE  2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) <= 0.1
), reached(business_id, member) AS (
    SELECT business_id, business_id FROM first_listings
    UNION
    SELECT business_id, target FROM reached JOIN links ON source = member
)
SELECT business_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY business_id
