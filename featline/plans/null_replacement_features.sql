-- Balance features over 1, 4 and 6 months, null features replaced by 0.
WITH labels AS (
    SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL
),
f AS (
    SELECT entity, attribute, fact_time, fact_id AS seq, v AS value, CASE WHEN attribute IN ('balance') THEN CASE WHEN regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(v) AS DOUBLE)) THEN TRY_CAST(trim(v) AS DOUBLE) END END AS x
    FROM (SELECT *, value AS v FROM facts
          WHERE attribute IN ('balance') AND entity IS NOT NULL AND fact_time IS NOT NULL)
),
j AS (
    SELECT l.label_id AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 1 MONTH, l.label_time - INTERVAL 4 MONTH, l.label_time - INTERVAL 6 MONTH)
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    coalesce(coalesce(count(j.value) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH), 0), 0) AS balance_count_1,
    coalesce(coalesce(count(j.value) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 4 MONTH), 0), 0) AS balance_count_4,
    coalesce(coalesce(count(j.value) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH), 0), 0) AS balance_count_6,
    coalesce(sum(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH), 0) AS balance_sum_1,
    coalesce(sum(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 4 MONTH), 0) AS balance_sum_4,
    coalesce(sum(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH), 0) AS balance_sum_6,
    coalesce(max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH), 0) AS balance_max_1,
    coalesce(max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 4 MONTH), 0) AS balance_max_4,
    coalesce(max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH), 0) AS balance_max_6,
    coalesce(stddev_samp(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH), 0) AS balance_stddev_1,
    coalesce(stddev_samp(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 4 MONTH), 0) AS balance_stddev_4,
    coalesce(stddev_samp(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH), 0) AS balance_stddev_6
FROM labels l
LEFT JOIN j ON j._lk = l.label_id
GROUP BY l.label_id, l.entity, l.label_time, l.target, l.campaign
