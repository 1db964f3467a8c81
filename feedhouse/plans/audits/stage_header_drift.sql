-- The header fields that differ from the mapped names.
SELECT *
FROM (
    SELECT data_ingestion_id, file_path,
        unnest(range(1, greatest(len(names), len(fields)) + 1))::INTEGER AS field_no,
        unnest(names) AS expected_name, unnest(fields) AS found_name
    FROM {{split_records}}
    WHERE has_header AND record_no = 1
)
WHERE trim(expected_name, ' ') IS DISTINCT FROM lower(trim(found_name, ' '))
