-- Stored fact keys with no parent row.
SELECT 'wh_trip' AS table_name, 'pickup_zone_id' AS column_name, CAST(count(*) FILTER (WHERE pickup_zone_id IS NOT NULL AND pickup_zone_id NOT IN (SELECT zone_id FROM wh_zone WHERE zone_id IS NOT NULL)) AS BIGINT) AS violations, 'wh_zone' AS parent FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'dropoff_zone_id' AS column_name, CAST(count(*) FILTER (WHERE dropoff_zone_id IS NOT NULL AND dropoff_zone_id NOT IN (SELECT zone_id FROM wh_zone WHERE zone_id IS NOT NULL)) AS BIGINT) AS violations, 'wh_zone' AS parent FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT payment_id FROM wh_payment WHERE payment_id IS NOT NULL)) AS BIGINT) AS violations, 'wh_payment' AS parent FROM wh_trip
UNION ALL
SELECT 'wh_trip' AS table_name, 'taxi_type_id' AS column_name, CAST(count(*) FILTER (WHERE taxi_type_id IS NOT NULL AND taxi_type_id NOT IN (SELECT taxi_type_id FROM wh_taxi_type WHERE taxi_type_id IS NOT NULL)) AS BIGINT) AS violations, 'wh_taxi_type' AS parent FROM wh_trip
