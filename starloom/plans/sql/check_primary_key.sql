-- Missing or repeated ids per stored table.
SELECT 'wh_zone' AS table_name, 'zone_id' AS column_name, CAST(count(*) FILTER (WHERE zone_id IS NULL) + count(zone_id) - count(DISTINCT zone_id) AS BIGINT) AS violations FROM wh_zone
UNION ALL
SELECT 'wh_payment' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) + count(payment_id) - count(DISTINCT payment_id) AS BIGINT) AS violations FROM wh_payment
UNION ALL
SELECT 'wh_taxi_type' AS table_name, 'taxi_type_id' AS column_name, CAST(count(*) FILTER (WHERE taxi_type_id IS NULL) + count(taxi_type_id) - count(DISTINCT taxi_type_id) AS BIGINT) AS violations FROM wh_taxi_type
UNION ALL
SELECT 'wh_trip' AS table_name, 'trip_id' AS column_name, CAST(count(*) FILTER (WHERE trip_id IS NULL) + count(trip_id) - count(DISTINCT trip_id) AS BIGINT) AS violations FROM wh_trip
