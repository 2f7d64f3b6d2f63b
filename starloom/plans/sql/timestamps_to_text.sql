-- Pickup and drop-off as text, fractions of a second cut off.
SELECT row_ord, strftime(pickup, '%Y-%m-%d %H:%M:%S') AS pickup, strftime(dropoff, '%Y-%m-%d %H:%M:%S') AS dropoff FROM trip_records
