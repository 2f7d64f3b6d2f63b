-- Cells imputed, rows removed by each rule in turn, rows left.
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
counts AS (
  SELECT
    coalesce(sum(CAST(payment IS NULL AS BIGINT) + CAST(pickup_zone IS NULL AS BIGINT) + CAST(dropoff_zone IS NULL AS BIGINT) + CAST(pickup_borough IS NULL AS BIGINT) + CAST(dropoff_borough IS NULL AS BIGINT)), 0) AS r1,
    count(*) FILTER (WHERE step = 'R2') AS r2,
    count(*) FILTER (WHERE step = 'R3') AS r3,
    count(*) FILTER (WHERE step = 'R4') AS r4,
    count(*) FILTER (WHERE step = 'R5') AS r5,
    count(*) FILTER (WHERE step IS NULL) AS kept
  FROM labelled
)
SELECT 'R1' AS step, 'missing categoricals imputed' AS rule, 'cells' AS unit, CAST(r1 AS BIGINT) AS n FROM counts
UNION ALL SELECT 'R2', 'duration_min <= 0', 'rows', CAST(r2 AS BIGINT) FROM counts
UNION ALL SELECT 'R3', 'speed_mph > 60', 'rows', CAST(r3 AS BIGINT) FROM counts
UNION ALL SELECT 'R4', 'distance = 0', 'rows', CAST(r4 AS BIGINT) FROM counts
UNION ALL SELECT 'R5', 'passengers = 0', 'rows', CAST(r5 AS BIGINT) FROM counts
UNION ALL SELECT 'final', 'rows left', 'rows', CAST(kept AS BIGINT) FROM counts
