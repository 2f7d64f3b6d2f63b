-- The drop-off role under common names.
SELECT row_ord, dropoff_zone AS zone, dropoff_borough AS borough FROM trip_records
