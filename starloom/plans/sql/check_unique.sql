-- Repeated natural keys per stored dimension.
SELECT 'wh_zone' AS table_name, 'zone' AS column_name, CAST(count(zone) - count(DISTINCT zone) AS BIGINT) AS violations FROM wh_zone
UNION ALL
SELECT 'wh_payment' AS table_name, 'payment' AS column_name, CAST(count(payment) - count(DISTINCT payment) AS BIGINT) AS violations FROM wh_payment
UNION ALL
SELECT 'wh_taxi_type' AS table_name, 'color' AS column_name, CAST(count(color) - count(DISTINCT color) AS BIGINT) AS violations FROM wh_taxi_type
