-- Missing cells per imputed column.
SELECT 'payment' AS column_name, CAST(count(*) FILTER (WHERE payment IS NULL) AS BIGINT) AS nulls FROM trip_records
UNION ALL
SELECT 'pickup_zone' AS column_name, CAST(count(*) FILTER (WHERE pickup_zone IS NULL) AS BIGINT) AS nulls FROM trip_records
UNION ALL
SELECT 'dropoff_zone' AS column_name, CAST(count(*) FILTER (WHERE dropoff_zone IS NULL) AS BIGINT) AS nulls FROM trip_records
UNION ALL
SELECT 'pickup_borough' AS column_name, CAST(count(*) FILTER (WHERE pickup_borough IS NULL) AS BIGINT) AS nulls FROM trip_records
UNION ALL
SELECT 'dropoff_borough' AS column_name, CAST(count(*) FILTER (WHERE dropoff_borough IS NULL) AS BIGINT) AS nulls FROM trip_records
