-- Payment values keyed in code-point order, NULL last.
SELECT CAST(row_number() OVER (ORDER BY payment ASC NULLS LAST) AS BIGINT) AS payment_id, payment
FROM (SELECT DISTINCT payment FROM trip_records)
