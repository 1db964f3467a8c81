-- The line table after each interval without a bad record has been appended.
SELECT * FROM raw_lineitem
UNION ALL
SELECT * EXCLUDE (modified_at, file_path),
    true, time_bucket(INTERVAL 10 MINUTE, modified_at) + INTERVAL 10 MINUTE, NULL
FROM {{delivered_lines}}
WHERE EXISTS (FROM {{first_feeds}} WHERE feed = 'lineitem' AND width = 16)
    AND time_bucket(INTERVAL 10 MINUTE, modified_at) NOT IN (
        SELECT time_bucket(INTERVAL 10 MINUTE, modified_at) FROM {{bad_line_records}})
