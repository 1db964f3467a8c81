-- The 1995 lines in order of ship date, with their rank.
SELECT rank() OVER (ORDER BY l_shipdate) AS sort_rank, *
FROM {{fact_lineitem}}
ORDER BY l_shipdate
