-- Zones placed in more than one borough and the borough kept.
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
),
roles AS (
  SELECT row_ord, CAST(0 AS BIGINT) AS role, pickup_zone AS zone, pickup_borough AS borough FROM clean
  UNION ALL
  SELECT row_ord, CAST(1 AS BIGINT) AS role, dropoff_zone AS zone, dropoff_borough AS borough FROM clean
),
first_borough AS (
  SELECT zone, first(borough ORDER BY role, row_ord) AS borough FROM roles GROUP BY zone
),
per_zone AS (
  SELECT zone, CAST(count(DISTINCT borough) AS BIGINT) AS n_boroughs, CAST(count(*) AS BIGINT) AS n_rows
  FROM roles GROUP BY zone
)
SELECT p.zone, p.n_boroughs, p.n_rows, f.borough AS borough_kept
FROM per_zone p JOIN first_borough f ON p.zone = f.zone
WHERE p.n_boroughs >= 2
