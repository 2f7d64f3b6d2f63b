-- Distinct taxi colors, NULL included.
SELECT DISTINCT color FROM trip_records
