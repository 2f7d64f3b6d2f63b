-- NULL foreign-key cells in the stored fact.
SELECT CAST(coalesce(sum(CAST(pickup_zone_id IS NULL AS BIGINT) + CAST(dropoff_zone_id IS NULL AS BIGINT) + CAST(payment_id IS NULL AS BIGINT) + CAST(taxi_type_id IS NULL AS BIGINT)), 0) AS BIGINT) AS n FROM wh_trip
