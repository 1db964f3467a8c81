-- Every record of every readable feed with its fields, which are null if the quoting is broken.
WITH routed AS (
    SELECT data_ingestion_id, names, sep, quoted, has_header,
        file_path, modified_at, record_no, record_text,
        regexp_replace(record_text, '\r$', '') AS line,
        '("(?:[^"]|"")*"|[^"' || sep || '][^' || sep || ']*|)[' || sep || ']' AS one_field
    FROM stage_records r
    JOIN {{feed_settings}} f
        ON r.stage_name = f.stage_name AND starts_with(file_path, source_path)
    WHERE readable
), split AS (
    SELECT *, list_transform(
        CASE WHEN NOT quoted THEN string_split(line, sep)
            WHEN regexp_full_match(line || sep, '(?:' || one_field || ')*') THEN list_transform(
                regexp_extract_all(line || sep, one_field, 1),
                lambda x: if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x))
        END, lambda x: nullif(x, '')) AS fields
    FROM routed
)
SELECT * EXCLUDE (sep, quoted, line, one_field),
    line <> '' AND NOT (has_header AND record_no = 1) AS is_data,
    coalesce(len(fields) = len(names), false) AS well_shaped
FROM split
