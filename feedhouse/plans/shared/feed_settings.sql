-- Every feed with its dialect, its mapped names and what is in order about it.
SELECT h.*, names,
    coalesce(upper(file_format_name), '') AS format,
    regexp_full_match(format, 'S3_CSV_(COMMA|PIPE|SEMI_COLON)_(WITH|WO)_DOUBLE_QUOTES'
        || '(_GZIP)?_SKIP_HEADER_[01]')
        AND (format LIKE '%COMMA%' OR format NOT LIKE '%GZIP%') AS known_format,
    CASE WHEN format LIKE '%COMMA%' THEN ',' WHEN format LIKE '%PIPE%' THEN '|' ELSE ';' END AS sep,
    format LIKE '%WITH%' AS quoted,
    format LIKE '%1' AS has_header,
    coalesce(sound, false) AS mapped,
    stage_name IS NOT NULL AND source_path IS NOT NULL AND known_format AND mapped AS readable,
    coalesce(list_has_all(names,
        list_transform(string_split(unique_key_columns, ','), lambda k: lower(trim(k, ' ')))
    ), false) AS keyed
FROM feed_header h
LEFT JOIN (
    SELECT data_ingestion_id, list(column_name ORDER BY field_no) AS names,
        bool_and(known) AND count(DISTINCT column_order) = count(*)
            AND count(DISTINCT column_name) = count(*) AS sound
    FROM {{mapped_columns}}
    GROUP BY data_ingestion_id
) USING (data_ingestion_id)
