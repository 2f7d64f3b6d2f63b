-- Missing cells in the five imputed categoricals over all raw rows.
SELECT CAST(coalesce(sum(CAST(payment IS NULL AS BIGINT) + CAST(pickup_zone IS NULL AS BIGINT) + CAST(dropoff_zone IS NULL AS BIGINT) + CAST(pickup_borough IS NULL AS BIGINT) + CAST(dropoff_borough IS NULL AS BIGINT)), 0) AS BIGINT) AS n
FROM trip_records
