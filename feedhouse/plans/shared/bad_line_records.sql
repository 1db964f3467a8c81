-- The bad records of the feed lineitem.
SELECT *
FROM {{judged_records}}
WHERE bad AND data_ingestion_id = (
    SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'lineitem')
