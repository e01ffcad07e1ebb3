-- The restaurant extract with empty strings as null.
SELECT restaurant_id, nullif(restaurant_name, '') AS restaurant_name, nullif(cuisine_type, '') AS cuisine_type,
       nullif(restaurant_address, '') AS restaurant_address, nullif(restaurant_rating, '') AS restaurant_rating
FROM dim_restaurants
