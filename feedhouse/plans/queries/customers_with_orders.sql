-- Every customer with its order rows of 1992, if any.
SELECT c_custkey, c_name, o_orderkey, o_orderdate, o_totalprice
FROM {{latest_customers}} LEFT JOIN {{orders_of_the_year}} ON c_custkey = o_custkey
