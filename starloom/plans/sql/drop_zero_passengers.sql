-- Rule R5 alone.
SELECT row_ord, passengers FROM trip_records WHERE passengers IS NULL OR passengers <> 0
