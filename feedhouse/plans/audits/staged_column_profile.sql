-- A profile of each mapped column of the readable feeds.
SELECT data_ingestion_id, c.column_name, count(record_no) AS records,
    count(record_no) - count(field) AS null_fields, count(*) FILTER (misfit) AS misfit_fields,
    count(DISTINCT field) AS distinct_texts, max(length(field))::INTEGER AS longest
FROM {{mapped_columns}} c
LEFT JOIN {{checked_fields}} USING (data_ingestion_id, field_no)
WHERE data_ingestion_id IN (SELECT data_ingestion_id FROM {{feed_settings}} WHERE readable)
GROUP BY ALL
