-- The shared zone dimension.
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
dim_zone AS (
  SELECT CAST(row_number() OVER (ORDER BY zone ASC NULLS LAST) AS BIGINT) AS zone_id, zone, borough
  FROM first_borough
),
dim_payment AS (
  SELECT CAST(row_number() OVER (ORDER BY payment ASC NULLS LAST) AS BIGINT) AS payment_id, payment
  FROM (SELECT DISTINCT payment FROM clean)
),
dim_taxi_type AS (
  SELECT CAST(row_number() OVER (ORDER BY color ASC NULLS LAST) AS BIGINT) AS taxi_type_id, color
  FROM (SELECT DISTINCT color FROM clean)
),
fact_trips AS (
  SELECT
    CAST(row_number() OVER (ORDER BY c.row_ord) AS BIGINT) AS trip_id,
    c.pickup AS pickup_ts, c.dropoff AS dropoff_ts,
    zp.zone_id AS pickup_zone_id, zd.zone_id AS dropoff_zone_id,
    p.payment_id, t.taxi_type_id,
    c.passengers, c.distance, c.fare, c.tip, c.tolls, c.total,
    round_even(c.duration_min * 100, 0) / 100 AS duration_min,
    round_even(c.speed_mph * 100, 0) / 100 AS speed_mph,
    c.row_ord
  FROM clean c
  LEFT JOIN dim_zone zp ON c.pickup_zone IS NOT DISTINCT FROM zp.zone
  LEFT JOIN dim_zone zd ON c.dropoff_zone IS NOT DISTINCT FROM zd.zone
  LEFT JOIN dim_payment p ON c.payment IS NOT DISTINCT FROM p.payment
  LEFT JOIN dim_taxi_type t ON c.color IS NOT DISTINCT FROM t.color
)
SELECT zone_id, zone, borough FROM dim_zone
