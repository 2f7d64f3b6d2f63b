-- Drop-off zones with their position in code-point order, NULL last.
SELECT CAST(row_number() OVER (ORDER BY zone ASC NULLS LAST) AS BIGINT) AS pos, zone
FROM (SELECT DISTINCT dropoff_zone AS zone FROM trip_records)
