-- Rule R1 on every raw row.
SELECT row_ord, coalesce(payment, 'Unknown') AS payment, coalesce(pickup_zone, 'Unknown') AS pickup_zone, coalesce(dropoff_zone, 'Unknown') AS dropoff_zone, coalesce(pickup_borough, 'Unknown') AS pickup_borough, coalesce(dropoff_borough, 'Unknown') AS dropoff_borough
FROM trip_records
