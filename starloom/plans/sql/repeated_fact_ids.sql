-- Stored trip ids in two or more rows, with the number of distinct versions.
SELECT trip_id, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM (
  SELECT trip_id, pickup_ts, dropoff_ts, pickup_zone_id, dropoff_zone_id, payment_id, taxi_type_id, passengers, distance, fare, tip, tolls, total, duration_min, speed_mph, count(*) AS c
  FROM wh_trip WHERE trip_id IS NOT NULL
  GROUP BY ALL
)
GROUP BY trip_id
HAVING sum(c) > 1
