SELECT o_orderkey, l_linenumber,
       l_suppkey::VARCHAR AS l_suppkey,
       TRY_CAST(trunc(l_quantity) AS INTEGER) AS l_quantity,
       coalesce(if(upper(trim(l_returnflag, ' ')) = 'N', 'none', upper(trim(l_returnflag, ' '))), 'unknown')
           AS l_returnflag,
       coalesce(o_orderpriority, 'unknown') AS o_orderpriority
FROM lineitem JOIN orders ON o_orderkey = l_orderkey
