-- Rule R4 alone.
SELECT row_ord, distance FROM trip_records WHERE distance IS NULL OR NOT (distance = 0)
