-- Riders ranked by rating (rounded half-up to one decimal) within vehicle type.
WITH r AS (
  SELECT rider_id, nullif(lower(trim(rider_vehicle_type)), '') AS vehicle_type,
         CASE WHEN regexp_full_match(trim(rider_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   AND abs(round(CAST(trim(rider_rating) AS DECIMAL(38, 18)), 1)) < 100
              THEN CAST(round(CAST(trim(rider_rating) AS DECIMAL(38, 18)), 1) AS DECIMAL(3, 1)) END AS rating
  FROM dim_riders
)
SELECT vehicle_type, rider_id, rating,
       CAST(rank() OVER (PARTITION BY vehicle_type ORDER BY rating DESC NULLS LAST) AS INTEGER) AS rank
FROM r WHERE vehicle_type IS NOT NULL
