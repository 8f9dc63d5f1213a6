-- Least-squares slope of value on time in days of balance and risk_score.
WITH labels AS (
    SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL
),
f AS (
    SELECT entity, attribute, fact_time, fact_id AS seq, v AS value, CASE WHEN attribute IN ('balance', 'risk_score') THEN CASE WHEN regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(v) AS DOUBLE)) THEN TRY_CAST(trim(v) AS DOUBLE) END END AS x
    FROM (SELECT *, value AS v FROM facts
          WHERE attribute IN ('balance', 'risk_score') AND entity IS NOT NULL AND fact_time IS NOT NULL)
),
j AS (
    SELECT l.label_id AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 1 MONTH, l.label_time - INTERVAL 3 MONTH, l.label_time - INTERVAL 6 MONTH)
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) >= 2 AND min(j.fact_time) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.x IS NOT NULL) < max(j.fact_time) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.x IS NOT NULL) THEN regr_slope(j.x, ((epoch_us(j.fact_time) - epoch_us(j.label_time)) / 86400000000.0)) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.x IS NOT NULL) END AS balance_gradient_1,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 3 MONTH) >= 2 AND min(j.fact_time) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 3 MONTH AND j.x IS NOT NULL) < max(j.fact_time) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 3 MONTH AND j.x IS NOT NULL) THEN regr_slope(j.x, ((epoch_us(j.fact_time) - epoch_us(j.label_time)) / 86400000000.0)) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 3 MONTH AND j.x IS NOT NULL) END AS balance_gradient_3,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) >= 2 AND min(j.fact_time) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.x IS NOT NULL) < max(j.fact_time) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.x IS NOT NULL) THEN regr_slope(j.x, ((epoch_us(j.fact_time) - epoch_us(j.label_time)) / 86400000000.0)) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.x IS NOT NULL) END AS balance_gradient_6,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 1 MONTH) >= 2 AND min(j.fact_time) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.x IS NOT NULL) < max(j.fact_time) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.x IS NOT NULL) THEN regr_slope(j.x, ((epoch_us(j.fact_time) - epoch_us(j.label_time)) / 86400000000.0)) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.x IS NOT NULL) END AS risk_score_gradient_1,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 3 MONTH) >= 2 AND min(j.fact_time) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 3 MONTH AND j.x IS NOT NULL) < max(j.fact_time) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 3 MONTH AND j.x IS NOT NULL) THEN regr_slope(j.x, ((epoch_us(j.fact_time) - epoch_us(j.label_time)) / 86400000000.0)) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 3 MONTH AND j.x IS NOT NULL) END AS risk_score_gradient_3,
    CASE WHEN count(j.x) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 6 MONTH) >= 2 AND min(j.fact_time) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.x IS NOT NULL) < max(j.fact_time) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.x IS NOT NULL) THEN regr_slope(j.x, ((epoch_us(j.fact_time) - epoch_us(j.label_time)) / 86400000000.0)) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 6 MONTH AND j.x IS NOT NULL) END AS risk_score_gradient_6
FROM labels l
LEFT JOIN j ON j._lk = l.label_id
GROUP BY l.label_id, l.entity, l.label_time, l.target, l.campaign
