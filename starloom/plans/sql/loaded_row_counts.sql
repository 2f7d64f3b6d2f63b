-- Row counts of the stored tables.
SELECT 'wh_zone' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM wh_zone
UNION ALL
SELECT 'wh_payment' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM wh_payment
UNION ALL
SELECT 'wh_taxi_type' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM wh_taxi_type
UNION ALL
SELECT 'wh_trip' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM wh_trip
