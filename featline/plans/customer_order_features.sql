-- Order total features per customer as of 1998-03-31 and 2000-01-01.
WITH labels AS (
    SELECT c_custkey AS entity, d.label_time, c_custkey * 10 + d.i AS _key FROM customer,
        (VALUES (TIMESTAMP '1998-03-31 00:00:00', 0), (TIMESTAMP '2000-01-01 00:00:00', 1)) d(label_time, i)
),
f AS (
    SELECT o_custkey AS entity, 'o_totalprice' AS attribute, o_orderdate AS fact_time, o_orderkey AS seq,
           o_totalprice AS value, o_totalprice AS x
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
j AS (
    SELECT l._key AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 1 MONTH, l.label_time - INTERVAL 18 MONTH, l.label_time - INTERVAL 2 MONTH, l.label_time - INTERVAL 6 MONTH)
)
SELECT l.entity AS c_custkey, l.label_time,
    sum(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS o_totalprice_sum_1,
    sum(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) AS o_totalprice_sum_2,
    sum(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS o_totalprice_sum_6,
    sum(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS o_totalprice_sum_18,
    min(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS o_totalprice_min_1,
    min(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) AS o_totalprice_min_2,
    min(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS o_totalprice_min_6,
    min(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS o_totalprice_min_18,
    max(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS o_totalprice_max_1,
    max(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) AS o_totalprice_max_2,
    max(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS o_totalprice_max_6,
    max(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS o_totalprice_max_18,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS o_totalprice_stddev_1,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) AS o_totalprice_stddev_2,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS o_totalprice_stddev_6,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS o_totalprice_stddev_18,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 1 MONTH), 0) AS o_totalprice_count_1,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 2 MONTH), 0) AS o_totalprice_count_2,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 6 MONTH), 0) AS o_totalprice_count_6,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'o_totalprice' AND j.fact_time > l.label_time - INTERVAL 18 MONTH), 0) AS o_totalprice_count_18
FROM labels l
LEFT JOIN j ON j._lk = l._key
GROUP BY l._key, l.entity, l.label_time
