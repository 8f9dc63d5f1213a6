-- Flagship features computed directly: one left join of each usable label to
-- its entity's status and balance facts of the previous 18 months, then one
-- filtered aggregate per feature.  Numeric text: trimmed decimal literal, finite.
WITH labels AS (
    SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL
),
f AS (
    SELECT entity, attribute, fact_time,
           CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
                THEN TRY_CAST(trim(value) AS DOUBLE) END AS x
    FROM facts
    WHERE attribute IN ('status', 'balance') AND entity IS NOT NULL AND fact_time IS NOT NULL
),
j AS (
    SELECT l.label_id, l.label_time, f.attribute, f.fact_time, f.x
    FROM labels l
    JOIN f ON f.entity = l.entity
          AND f.fact_time < l.label_time
          AND f.fact_time > l.label_time - INTERVAL 18 MONTH
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    sum(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS status_sum_1,
    sum(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) AS status_sum_2,
    sum(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS status_sum_6,
    sum(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS status_sum_18,
    min(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS status_min_1,
    min(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) AS status_min_2,
    min(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS status_min_6,
    min(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS status_min_18,
    max(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS status_max_1,
    max(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) AS status_max_2,
    max(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS status_max_6,
    max(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS status_max_18,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS status_stddev_1,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) AS status_stddev_2,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS status_stddev_6,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) AS status_stddev_18,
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
LEFT JOIN j ON j.label_id = l.label_id
GROUP BY l.label_id, l.entity, l.label_time, l.target, l.campaign
