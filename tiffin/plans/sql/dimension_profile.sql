-- Profile of every dimension column: rows, nulls, blanks, distinct values, longest text.
WITH cells AS (
  SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, false AS is_text FROM dim_customers
  UNION ALL SELECT 'dim_customers', 'customer_name', customer_name, true FROM dim_customers
  UNION ALL SELECT 'dim_customers', 'customer_email', customer_email, true FROM dim_customers
  UNION ALL SELECT 'dim_customers', 'customer_phone', customer_phone, true FROM dim_customers
  UNION ALL SELECT 'dim_customers', 'customer_address', customer_address, true FROM dim_customers
  UNION ALL SELECT 'dim_customers', 'registration_date', registration_date, true FROM dim_customers
  UNION ALL SELECT 'dim_restaurants', 'restaurant_id', CAST(restaurant_id AS VARCHAR), false FROM dim_restaurants
  UNION ALL SELECT 'dim_restaurants', 'restaurant_name', restaurant_name, true FROM dim_restaurants
  UNION ALL SELECT 'dim_restaurants', 'cuisine_type', cuisine_type, true FROM dim_restaurants
  UNION ALL SELECT 'dim_restaurants', 'restaurant_address', restaurant_address, true FROM dim_restaurants
  UNION ALL SELECT 'dim_restaurants', 'restaurant_rating', restaurant_rating, true FROM dim_restaurants
  UNION ALL SELECT 'dim_riders', 'rider_id', CAST(rider_id AS VARCHAR), false FROM dim_riders
  UNION ALL SELECT 'dim_riders', 'rider_name', rider_name, true FROM dim_riders
  UNION ALL SELECT 'dim_riders', 'rider_phone', rider_phone, true FROM dim_riders
  UNION ALL SELECT 'dim_riders', 'rider_vehicle_type', rider_vehicle_type, true FROM dim_riders
  UNION ALL SELECT 'dim_riders', 'vehicle_id', vehicle_id, true FROM dim_riders
  UNION ALL SELECT 'dim_riders', 'rider_rating', rider_rating, true FROM dim_riders
)
SELECT table_name, column_name, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE is_text AND value IS NOT NULL AND regexp_full_match(value, '\s*')) AS blanks,
       count(DISTINCT value) AS distinct_values,
       CAST(max(CASE WHEN is_text THEN length(value) END) AS INTEGER) AS max_length
FROM cells GROUP BY 1, 2
