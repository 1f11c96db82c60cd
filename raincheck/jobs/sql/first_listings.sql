-- The first line of each business.
SELECT * FROM described_businesses
WHERE business_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no) = 1
