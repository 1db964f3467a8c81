-- Every record of every readable feed, and whether it is good or bad.
SELECT *,
    is_data AND well_shaped AND misfit_column IS NULL AS good,
    is_data AND NOT (well_shaped AND misfit_column IS NULL) AS bad
FROM {{split_records}}
LEFT JOIN (
    SELECT data_ingestion_id, file_path, record_no,
        arg_min(column_name, field_no) AS misfit_column, arg_min(is_text, field_no) AS too_long
    FROM {{checked_fields}}
    WHERE misfit
    GROUP BY ALL
) USING (data_ingestion_id, file_path, record_no)
