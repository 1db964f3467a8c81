-- One row for each delivered change of a customer, ending where the next begins.
WITH sightings AS (
    SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
        start_date
    FROM (SELECT *, modified_at AS start_date FROM {{delivered_customers}})
    WHERE c_custkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c_custkey, start_date ORDER BY file_path DESC,
        c_name DESC, c_address DESC, c_nationkey DESC, c_phone DESC, c_acctbal DESC,
        c_mktsegment DESC, c_comment DESC) = 1
), changes AS (
    SELECT *, [c_name::VARCHAR, c_address::VARCHAR, c_nationkey::VARCHAR, c_phone::VARCHAR,
        c_acctbal::VARCHAR, c_mktsegment::VARCHAR, c_comment::VARCHAR] AS content
    FROM sightings
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY c_custkey ORDER BY start_date NULLS FIRST)
)
SELECT * EXCLUDE (start_date, content),
    lead(start_date) OVER later IS NULL AS current_flag, start_date,
    lead(start_date) OVER later AS end_date
FROM changes
WINDOW later AS (PARTITION BY c_custkey ORDER BY start_date NULLS FIRST)
