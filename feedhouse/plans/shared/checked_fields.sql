-- Every field of the well-shaped data records, and whether it fails to fit its declared type.
SELECT data_ingestion_id, file_path, record_no, field_no, column_name, field,
    kind IN ('VARCHAR', 'CHAR', 'STRING') AS is_text,
    field IS NOT NULL AND NOT coalesce(CASE kind
        WHEN 'NUMBER' THEN
            regexp_full_match(field, '[+-]?\d+(\.\d+)?')
            AND length(regexp_extract(field, '^[+-]?0*(\d*)', 1)) <= coalesce(size, 38) - places
            -- All nines can still overflow, by being rounded up.
            AND NOT regexp_matches(field, '^[+-]?0*' || repeat('9', coalesce(size, 38) - places)
                || '\.' || repeat('9', places) || '[5-9]')
        WHEN 'BOOLEAN' THEN lower(field) IN ('true', 'false')
        WHEN 'DATE' THEN strftime(try_cast(field AS DATE), '%Y-%m-%d') = field
        WHEN 'TIMESTAMP_NTZ' THEN
            strftime(try_cast(field[:19] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field[:19]
            AND regexp_full_match(field[20:], '(\.\d+)?')
        ELSE size IS NULL OR length(field) <= size
    END, false) AS misfit
FROM (
    SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no
    FROM {{split_records}}
    WHERE is_data AND well_shaped
)
JOIN {{mapped_columns}} USING (data_ingestion_id, field_no)
