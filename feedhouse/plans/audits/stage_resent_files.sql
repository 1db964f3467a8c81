-- The files whose records equal those of an earlier file of their stage.
SELECT stage_name, file_path,
    first_value(file_path) OVER (PARTITION BY stage_name, content ORDER BY arrived, file_path)
        AS original_path,
    len(content) AS records
FROM (
    SELECT stage_name, file_path, max(modified_at) AS arrived,
        list(record_no || ':' || record_text ORDER BY record_no) AS content
    FROM stage_records
    GROUP BY ALL
)
QUALIFY file_path <> original_path
