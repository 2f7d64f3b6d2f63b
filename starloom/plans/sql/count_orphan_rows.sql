-- Stored fact rows whose pickup or drop-off zone has no zone row.
SELECT CAST(count(*) FILTER (WHERE pickup_zone_id IS NULL OR dropoff_zone_id IS NULL OR pickup_zone_id NOT IN (SELECT zone_id FROM wh_zone WHERE zone_id IS NOT NULL) OR dropoff_zone_id NOT IN (SELECT zone_id FROM wh_zone WHERE zone_id IS NOT NULL)) AS BIGINT) AS n FROM wh_trip
