-- Each nation with its region.
SELECT n_nationkey, n_name, n_regionkey, n_comment, r_name, r_comment
FROM raw_nation JOIN raw_region ON n_regionkey = r_regionkey
