-- Balance features for every entity as of 2023-03-31 and 2024-01-01.
WITH labels AS (
    SELECT e.entity, d.label_time, e.entity || '@' || CAST(d.label_time AS VARCHAR) AS _key FROM (SELECT DISTINCT entity FROM facts WHERE entity IS NOT NULL) e,
        (VALUES (TIMESTAMP '2023-03-31 00:00:00'), (TIMESTAMP '2024-01-01 00:00:00')) d(label_time)
),
f AS (
    SELECT entity, attribute, fact_time, fact_id AS seq, v AS value, CASE WHEN attribute IN ('balance') THEN CASE WHEN regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(v) AS DOUBLE)) THEN TRY_CAST(trim(v) AS DOUBLE) END END AS x
    FROM (SELECT *, value AS v FROM facts
          WHERE attribute IN ('balance') AND entity IS NOT NULL AND fact_time IS NOT NULL)
),
j AS (
    SELECT l._key AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 1 MONTH, l.label_time - INTERVAL 18 MONTH, l.label_time - INTERVAL 2 MONTH, l.label_time - INTERVAL 6 MONTH)
)
SELECT l.entity, l.label_time,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH), 0) AS balance_count_1,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH), 0) AS balance_count_2,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH), 0) AS balance_count_6,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH), 0) AS balance_count_18,
    sum(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS balance_sum_1,
    sum(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) AS balance_sum_2,
    sum(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS balance_sum_6,
    sum(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS balance_sum_18,
    min(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS balance_min_1,
    min(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) AS balance_min_2,
    min(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS balance_min_6,
    min(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS balance_min_18,
    max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS balance_max_1,
    max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) AS balance_max_2,
    max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS balance_max_6,
    max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS balance_max_18,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS balance_stddev_1,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) AS balance_stddev_2,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS balance_stddev_6,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS balance_stddev_18
FROM labels l
LEFT JOIN j ON j._lk = l._key
GROUP BY l._key, l.entity, l.label_time
