-- Raw trips unchanged.
SELECT * FROM trip_records
