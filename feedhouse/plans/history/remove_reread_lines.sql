-- The distinct order lines, and how often and when each was loaded.
SELECT * EXCLUDE (current_flag, start_date, end_date),
    count(*) AS copies, min(start_date) AS first_loaded, max(start_date) AS last_loaded
FROM raw_lineitem
GROUP BY ALL
