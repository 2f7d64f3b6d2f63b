-- Rule R2 alone.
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
)
SELECT row_ord, duration_min FROM sped WHERE duration_min IS NULL OR duration_min > 0
