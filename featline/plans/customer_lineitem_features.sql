-- Net line revenue shipped per customer as of 1998-03-31 over 1 and 6 months.
WITH labels AS (
    SELECT c_custkey AS entity, TIMESTAMP '1998-03-31 00:00:00' AS label_time FROM customer
),
f AS (
    SELECT o_custkey AS entity, 'net' AS attribute, l_shipdate AS fact_time, l_orderkey AS seq,
           l_extendedprice * (1 - l_discount) AS value, l_extendedprice * (1 - l_discount) AS x
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
),
j AS (
    SELECT l.entity AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 1 MONTH, l.label_time - INTERVAL 6 MONTH)
)
SELECT l.entity AS c_custkey, l.label_time,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'net' AND j.fact_time > l.label_time - INTERVAL 1 MONTH), 0) AS net_count_1,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'net' AND j.fact_time > l.label_time - INTERVAL 6 MONTH), 0) AS net_count_6,
    sum(j.x) FILTER (WHERE j.attribute = 'net' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS net_sum_1,
    sum(j.x) FILTER (WHERE j.attribute = 'net' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS net_sum_6,
    avg(j.x) FILTER (WHERE j.attribute = 'net' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS net_mean_1,
    avg(j.x) FILTER (WHERE j.attribute = 'net' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS net_mean_6
FROM labels l
LEFT JOIN j ON j._lk = l.entity
GROUP BY l.entity, l.label_time
