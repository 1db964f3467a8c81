-- The line table after an APPEND load.
SELECT * FROM raw_lineitem
UNION ALL
SELECT * EXCLUDE (modified_at, file_path), true, TIMESTAMP '1998-01-08', NULL
FROM {{delivered_lines}}
WHERE EXISTS (FROM {{first_feeds}} WHERE feed = 'lineitem' AND width = 16)
    AND NOT EXISTS (FROM {{bad_line_records}})
