-- The good parcel scans in their declared types.
SELECT * EXCLUDE (modified_at, file_path) FROM {{delivered_parcel_scans}}
