-- The first feed of each name, if it has a destination, with the width of its mapping.
SELECT data_ingestion_name AS feed, len(names) AS width, keyed
FROM {{feed_settings}}
QUALIFY row_number() OVER (PARTITION BY data_ingestion_name ORDER BY data_ingestion_id) = 1
    AND destination_path IS NOT NULL
