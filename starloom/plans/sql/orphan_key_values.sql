-- Stored fact key values with no parent row and how many rows use them.
SELECT 'pickup_zone_id' AS column_name, pickup_zone_id AS key_value, CAST(count(*) AS BIGINT) AS rows FROM wh_trip WHERE pickup_zone_id IS NOT NULL AND pickup_zone_id NOT IN (SELECT zone_id FROM wh_zone WHERE zone_id IS NOT NULL) GROUP BY pickup_zone_id
UNION ALL
SELECT 'dropoff_zone_id' AS column_name, dropoff_zone_id AS key_value, CAST(count(*) AS BIGINT) AS rows FROM wh_trip WHERE dropoff_zone_id IS NOT NULL AND dropoff_zone_id NOT IN (SELECT zone_id FROM wh_zone WHERE zone_id IS NOT NULL) GROUP BY dropoff_zone_id
UNION ALL
SELECT 'payment_id' AS column_name, payment_id AS key_value, CAST(count(*) AS BIGINT) AS rows FROM wh_trip WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT payment_id FROM wh_payment WHERE payment_id IS NOT NULL) GROUP BY payment_id
UNION ALL
SELECT 'taxi_type_id' AS column_name, taxi_type_id AS key_value, CAST(count(*) AS BIGINT) AS rows FROM wh_trip WHERE taxi_type_id IS NOT NULL AND taxi_type_id NOT IN (SELECT taxi_type_id FROM wh_taxi_type WHERE taxi_type_id IS NOT NULL) GROUP BY taxi_type_id
