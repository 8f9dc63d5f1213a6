-- Geometric mean of txn_amount and login_count over 1 and 6 months.
WITH labels AS (
    SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL
),
f AS (
    SELECT entity, attribute, fact_time, fact_id AS seq, v AS value, CASE WHEN attribute IN ('txn_amount', 'login_count') THEN CASE WHEN regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(v) AS DOUBLE)) THEN TRY_CAST(trim(v) AS DOUBLE) END END AS x
    FROM (SELECT *, value AS v FROM facts
          WHERE attribute IN ('txn_amount', 'login_count') AND entity IS NOT NULL AND fact_time IS NOT NULL)
),
j AS (
    SELECT l.label_id AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 1 MONTH, l.label_time - INTERVAL 6 MONTH)
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'txn_amount' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) = 0 THEN NULL WHEN count(*) FILTER (WHERE j.attribute = 'txn_amount' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.x = 0) > 0 THEN 0.0 WHEN count(*) FILTER (WHERE j.attribute = 'txn_amount' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.x < 0) % 2 = 1 THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'txn_amount' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) = 1 THEN min(j.x) FILTER (WHERE j.attribute = 'txn_amount' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) END ELSE exp(avg(ln(abs(j.x))) FILTER (WHERE j.attribute = 'txn_amount' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.x IS NOT NULL)) END AS txn_amount_geomean_1,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'txn_amount' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) = 0 THEN NULL WHEN count(*) FILTER (WHERE j.attribute = 'txn_amount' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.x = 0) > 0 THEN 0.0 WHEN count(*) FILTER (WHERE j.attribute = 'txn_amount' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.x < 0) % 2 = 1 THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'txn_amount' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) = 1 THEN min(j.x) FILTER (WHERE j.attribute = 'txn_amount' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) END ELSE exp(avg(ln(abs(j.x))) FILTER (WHERE j.attribute = 'txn_amount' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.x IS NOT NULL)) END AS txn_amount_geomean_6,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'login_count' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) = 0 THEN NULL WHEN count(*) FILTER (WHERE j.attribute = 'login_count' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.x = 0) > 0 THEN 0.0 WHEN count(*) FILTER (WHERE j.attribute = 'login_count' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.x < 0) % 2 = 1 THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'login_count' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) = 1 THEN min(j.x) FILTER (WHERE j.attribute = 'login_count' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) END ELSE exp(avg(ln(abs(j.x))) FILTER (WHERE j.attribute = 'login_count' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.x IS NOT NULL)) END AS login_count_geomean_1,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'login_count' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) = 0 THEN NULL WHEN count(*) FILTER (WHERE j.attribute = 'login_count' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.x = 0) > 0 THEN 0.0 WHEN count(*) FILTER (WHERE j.attribute = 'login_count' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.x < 0) % 2 = 1 THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'login_count' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) = 1 THEN min(j.x) FILTER (WHERE j.attribute = 'login_count' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) END ELSE exp(avg(ln(abs(j.x))) FILTER (WHERE j.attribute = 'login_count' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.x IS NOT NULL)) END AS login_count_geomean_6
FROM labels l
LEFT JOIN j ON j._lk = l.label_id
GROUP BY l.label_id, l.entity, l.label_time, l.target, l.campaign
