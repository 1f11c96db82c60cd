SELECT * EXCLUDE (plain_city, is_restaurant, flat_categories)
FROM described_businesses
WHERE state = 'NV' AND plain_city = 'reno' AND is_restaurant
