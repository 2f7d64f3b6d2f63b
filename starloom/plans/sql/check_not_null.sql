-- NULL (and NaN) cells in every non-key stored column.
SELECT 'wh_zone' AS table_name, 'zone' AS column_name, CAST(count(*) FILTER (WHERE zone IS NULL) AS BIGINT) AS violations FROM wh_zone
UNION ALL
SELECT 'wh_zone' AS table_name, 'borough' AS column_name, CAST(count(*) FILTER (WHERE borough IS NULL) AS BIGINT) AS violations FROM wh_zone
UNION ALL
SELECT 'wh_payment' AS table_name, 'payment' AS column_name, CAST(count(*) FILTER (WHERE payment IS NULL) AS BIGINT) AS violations FROM wh_payment
UNION ALL
SELECT 'wh_taxi_type' AS table_name, 'color' AS column_name, CAST(count(*) FILTER (WHERE color IS NULL) AS BIGINT) AS violations FROM wh_taxi_type
UNION ALL
SELECT 'wh_trip' AS table_name, 'pickup_ts' AS column_name, CAST(count(*) FILTER (WHERE pickup_ts IS NULL) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'dropoff_ts' AS column_name, CAST(count(*) FILTER (WHERE dropoff_ts IS NULL) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'pickup_zone_id' AS column_name, CAST(count(*) FILTER (WHERE pickup_zone_id IS NULL) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'dropoff_zone_id' AS column_name, CAST(count(*) FILTER (WHERE dropoff_zone_id IS NULL) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'taxi_type_id' AS column_name, CAST(count(*) FILTER (WHERE taxi_type_id IS NULL) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'passengers' AS column_name, CAST(count(*) FILTER (WHERE passengers IS NULL) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'distance' AS column_name, CAST(count(*) FILTER (WHERE distance IS NULL OR isnan(distance)) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'fare' AS column_name, CAST(count(*) FILTER (WHERE fare IS NULL OR isnan(fare)) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'tip' AS column_name, CAST(count(*) FILTER (WHERE tip IS NULL OR isnan(tip)) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'tolls' AS column_name, CAST(count(*) FILTER (WHERE tolls IS NULL OR isnan(tolls)) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'total' AS column_name, CAST(count(*) FILTER (WHERE total IS NULL OR isnan(total)) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'duration_min' AS column_name, CAST(count(*) FILTER (WHERE duration_min IS NULL OR isnan(duration_min)) AS BIGINT) AS violations FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'speed_mph' AS column_name, CAST(count(*) FILTER (WHERE speed_mph IS NULL OR isnan(speed_mph)) AS BIGINT) AS violations FROM wh_trip
