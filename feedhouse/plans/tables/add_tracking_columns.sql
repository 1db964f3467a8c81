-- The products as current rows with unknown dates.
SELECT *, true AS current_flag, NULL::TIMESTAMP AS start_date, NULL::TIMESTAMP AS end_date
FROM raw_part
