-- Each good offer record, once for every run that found it.
SELECT run_at, file_path, * EXCLUDE (run_at, file_path, modified_at)
FROM (
    SELECT *, unnest(['1998-01-03', '1998-01-05', '1998-01-07'])::TIMESTAMP AS run_at
    FROM {{delivered_offers}}
)
WHERE modified_at < run_at
