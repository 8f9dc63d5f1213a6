-- The skew aggregate alone of status and balance over 1, 2, 6 and 18 months.
WITH labels AS (
    SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL
),
f AS (
    SELECT entity, attribute, fact_time, fact_id AS seq, v AS value, CASE WHEN attribute IN ('status', 'balance') THEN CASE WHEN regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(v) AS DOUBLE)) THEN TRY_CAST(trim(v) AS DOUBLE) END END AS x
    FROM (SELECT *, value AS v FROM facts
          WHERE attribute IN ('status', 'balance') AND entity IS NOT NULL AND fact_time IS NOT NULL)
),
j AS (
    SELECT l.label_id AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 1 MONTH, l.label_time - INTERVAL 18 MONTH, l.label_time - INTERVAL 2 MONTH, l.label_time - INTERVAL 6 MONTH)
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) >= 2 AND min(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) < max(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) = 2 THEN 0.0 ELSE skewness(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) - 2) / sqrt(count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) - 1)) END END AS status_skew_1,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) >= 2 AND min(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) < max(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) = 2 THEN 0.0 ELSE skewness(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) - 2) / sqrt(count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) - 1)) END END AS status_skew_2,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) >= 2 AND min(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) < max(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) = 2 THEN 0.0 ELSE skewness(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) - 2) / sqrt(count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) - 1)) END END AS status_skew_6,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) >= 2 AND min(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) < max(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) = 2 THEN 0.0 ELSE skewness(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) - 2) / sqrt(count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) - 1)) END END AS status_skew_18,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) >= 2 AND min(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) < max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) = 2 THEN 0.0 ELSE skewness(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) - 2) / sqrt(count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) - 1)) END END AS balance_skew_1,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) >= 2 AND min(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) < max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) = 2 THEN 0.0 ELSE skewness(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) - 2) / sqrt(count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 2 MONTH) - 1)) END END AS balance_skew_2,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) >= 2 AND min(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) < max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) = 2 THEN 0.0 ELSE skewness(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) - 2) / sqrt(count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) - 1)) END END AS balance_skew_6,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) >= 2 AND min(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) < max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) THEN CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) = 2 THEN 0.0 ELSE skewness(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) - 2) / sqrt(count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) * (count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 18 MONTH) - 1)) END END AS balance_skew_18
FROM labels l
LEFT JOIN j ON j._lk = l.label_id
GROUP BY l.label_id, l.entity, l.label_time, l.target, l.campaign
