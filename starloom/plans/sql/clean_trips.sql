-- Trips that survive rules R2 to R5, categoricals imputed, measures unrounded.
WITH measured AS (
  SELECT *, date_diff('microsecond', pickup, dropoff) / 1e6 / 60 AS duration_min
  FROM trip_records
),
sped AS (
  SELECT *,
    CASE WHEN isnan(distance) OR duration_min = 0 THEN NULL
         ELSE distance / (duration_min / 60) END AS speed_mph
  FROM measured
),
labelled AS (
  SELECT *,
    CASE WHEN duration_min <= 0 THEN 'R2'
         WHEN speed_mph > 60 THEN 'R3'
         WHEN distance = 0 THEN 'R4'
         WHEN passengers = 0 THEN 'R5' END AS step
  FROM sped
),
clean AS (
  SELECT row_ord, pickup, dropoff, passengers, distance, fare, tip, tolls, total, color,
    coalesce(payment, 'Unknown') AS payment,
    coalesce(pickup_zone, 'Unknown') AS pickup_zone,
    coalesce(dropoff_zone, 'Unknown') AS dropoff_zone,
    coalesce(pickup_borough, 'Unknown') AS pickup_borough,
    coalesce(dropoff_borough, 'Unknown') AS dropoff_borough,
    duration_min, speed_mph
  FROM labelled
  WHERE step IS NULL
)
SELECT * FROM clean
