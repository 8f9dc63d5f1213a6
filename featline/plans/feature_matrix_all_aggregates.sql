-- All nine aggregates of balance (continuous) and channel (categorical) over 1 and 6 months.
WITH labels AS (
    SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL
),
f AS (
    SELECT entity, attribute, fact_time, fact_id AS seq, v AS value, CASE WHEN attribute IN ('balance') THEN CASE WHEN regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(v) AS DOUBLE)) THEN TRY_CAST(trim(v) AS DOUBLE) END END AS x
    FROM (SELECT *, value AS v FROM facts
          WHERE attribute IN ('balance', 'channel') AND entity IS NOT NULL AND fact_time IS NOT NULL)
),
j AS (
    SELECT l.label_id AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 1 MONTH, l.label_time - INTERVAL 6 MONTH)
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH), 0) AS balance_count_1,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH), 0) AS balance_count_6,
    sum(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS balance_sum_1,
    sum(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS balance_sum_6,
    avg(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS balance_mean_1,
    avg(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS balance_mean_6,
    min(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS balance_min_1,
    min(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS balance_min_6,
    max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS balance_max_1,
    max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS balance_max_6,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS balance_stddev_1,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS balance_stddev_6,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) >= 2 AND min(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) < max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) = 2 THEN 0.0 ELSE skewness(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) - 2) / sqrt(count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) - 1)) END END AS balance_skew_1,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) >= 2 AND min(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) < max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) = 2 THEN 0.0 ELSE skewness(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) - 2) / sqrt(count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) - 1)) END END AS balance_skew_6,
    first(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS balance_first_1,
    first(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS balance_first_6,
    last(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS balance_last_1,
    last(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS balance_last_6,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 1 MONTH), 0) AS channel_count_1,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 6 MONTH), 0) AS channel_count_6,
    CAST(NULL AS DOUBLE) AS channel_sum_1,
    CAST(NULL AS DOUBLE) AS channel_sum_6,
    CAST(NULL AS DOUBLE) AS channel_mean_1,
    CAST(NULL AS DOUBLE) AS channel_mean_6,
    CAST(NULL AS DOUBLE) AS channel_min_1,
    CAST(NULL AS DOUBLE) AS channel_min_6,
    CAST(NULL AS DOUBLE) AS channel_max_1,
    CAST(NULL AS DOUBLE) AS channel_max_6,
    CAST(NULL AS DOUBLE) AS channel_stddev_1,
    CAST(NULL AS DOUBLE) AS channel_stddev_6,
    CAST(NULL AS DOUBLE) AS channel_skew_1,
    CAST(NULL AS DOUBLE) AS channel_skew_6,
    first(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS channel_first_1,
    first(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS channel_first_6,
    last(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) AS channel_last_1,
    last(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) AS channel_last_6
FROM labels l
LEFT JOIN j ON j._lk = l.label_id
GROUP BY l.label_id, l.entity, l.label_time, l.target, l.campaign
