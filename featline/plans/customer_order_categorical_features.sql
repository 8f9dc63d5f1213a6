-- Count, first, last and changes of order status and priority per customer.
WITH labels AS (
    SELECT c_custkey AS entity, d.label_time, c_custkey * 10 + d.i AS _key FROM customer,
        (VALUES (TIMESTAMP '1998-03-31 00:00:00', 0), (TIMESTAMP '2000-01-01 00:00:00', 1)) d(label_time, i)
),
f AS (
    SELECT o_custkey AS entity, 'o_orderstatus' AS attribute, o_orderdate AS fact_time, o_orderkey AS seq,
           o_orderstatus AS value, CAST(NULL AS DOUBLE) AS x
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    UNION ALL
    SELECT o_custkey, 'o_orderpriority', o_orderdate, o_orderkey, o_orderpriority, CAST(NULL AS DOUBLE)
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
j AS (
    SELECT l._key AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 18 MONTH, l.label_time - INTERVAL 6 MONTH)
)
SELECT l.entity AS c_custkey, l.label_time,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'o_orderstatus' AND j.fact_time > l.label_time - INTERVAL 6 MONTH), 0) AS o_orderstatus_count_6,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'o_orderstatus' AND j.fact_time > l.label_time - INTERVAL 18 MONTH), 0) AS o_orderstatus_count_18,
    first(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'o_orderstatus' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS o_orderstatus_first_6,
    first(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'o_orderstatus' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS o_orderstatus_first_18,
    last(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'o_orderstatus' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS o_orderstatus_last_6,
    last(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'o_orderstatus' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS o_orderstatus_last_18,
    coalesce(coalesce(len(list_filter(range(1, len(list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'o_orderstatus' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.value IS NOT NULL))), lambda i: (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'o_orderstatus' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.value IS NOT NULL))[i + 1] <> (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'o_orderstatus' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.value IS NOT NULL))[i])), 0), 0) AS o_orderstatus_num_flips_6,
    coalesce(coalesce(len(list_filter(range(1, len(list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'o_orderstatus' AND j.fact_time > l.label_time - INTERVAL 18 MONTH AND j.value IS NOT NULL))), lambda i: (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'o_orderstatus' AND j.fact_time > l.label_time - INTERVAL 18 MONTH AND j.value IS NOT NULL))[i + 1] <> (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'o_orderstatus' AND j.fact_time > l.label_time - INTERVAL 18 MONTH AND j.value IS NOT NULL))[i])), 0), 0) AS o_orderstatus_num_flips_18,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'o_orderpriority' AND j.fact_time > l.label_time - INTERVAL 6 MONTH), 0) AS o_orderpriority_count_6,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'o_orderpriority' AND j.fact_time > l.label_time - INTERVAL 18 MONTH), 0) AS o_orderpriority_count_18,
    first(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'o_orderpriority' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS o_orderpriority_first_6,
    first(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'o_orderpriority' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS o_orderpriority_first_18,
    last(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'o_orderpriority' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS o_orderpriority_last_6,
    last(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'o_orderpriority' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS o_orderpriority_last_18,
    coalesce(coalesce(len(list_filter(range(1, len(list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'o_orderpriority' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.value IS NOT NULL))), lambda i: (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'o_orderpriority' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.value IS NOT NULL))[i + 1] <> (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'o_orderpriority' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.value IS NOT NULL))[i])), 0), 0) AS o_orderpriority_num_flips_6,
    coalesce(coalesce(len(list_filter(range(1, len(list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'o_orderpriority' AND j.fact_time > l.label_time - INTERVAL 18 MONTH AND j.value IS NOT NULL))), lambda i: (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'o_orderpriority' AND j.fact_time > l.label_time - INTERVAL 18 MONTH AND j.value IS NOT NULL))[i + 1] <> (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'o_orderpriority' AND j.fact_time > l.label_time - INTERVAL 18 MONTH AND j.value IS NOT NULL))[i])), 0), 0) AS o_orderpriority_num_flips_18
FROM labels l
LEFT JOIN j ON j._lk = l._key
GROUP BY l._key, l.entity, l.label_time
