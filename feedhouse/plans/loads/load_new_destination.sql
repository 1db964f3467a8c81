-- The parcel scan table after its first load.
SELECT *, true AS current_flag, TIMESTAMP '1998-01-08' AS start_date, NULL::TIMESTAMP AS end_date
FROM {{newest_parcel_scans}}
WHERE EXISTS (FROM {{first_feeds}} WHERE feed = 'parcel_scans' AND width = 8 AND keyed)
