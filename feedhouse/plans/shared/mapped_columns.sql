-- Every mapping row with its field number and the parts of its declared type.
SELECT data_ingestion_id, destination_column_order AS column_order,
    lower(destination_column_name) AS column_name,
    row_number() OVER (PARTITION BY data_ingestion_id ORDER BY column_order) AS field_no,
    regexp_extract(declared, '^[A-Z_]+') AS kind,
    try_cast(regexp_extract(declared, '\((\d+)', 1) AS INTEGER) AS size,
    coalesce(try_cast(regexp_extract(declared, ',(\d+)', 1) AS INTEGER), 0) AS places,
    regexp_full_match(declared, 'NUMBER(\(\d+,\d+\))?|VARCHAR(\(\d+\))?|CHAR\(\d+\)|STRING'
        || '|BOOLEAN|DATE|TIMESTAMP_NTZ\(9\)') AS known
FROM (SELECT *, coalesce(upper(destination_column_datatype), '') AS declared FROM feed_mapping)
