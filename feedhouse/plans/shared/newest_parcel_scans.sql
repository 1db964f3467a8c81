-- The newest good record per key of the feed parcel_scans.
SELECT * EXCLUDE (modified_at, file_path)
FROM {{delivered_parcel_scans}}
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY modified_at DESC, file_path DESC,
    order_key DESC, depot DESC, scanned_at DESC, weight_kg DESC, delivered DESC, due_date DESC,
    remark DESC) = 1
