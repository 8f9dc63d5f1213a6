-- Mean, max and latest balance and risk score from snapshots over 3 and 12 months.
WITH labels AS (
    SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL
),
f AS (
    SELECT entity, attribute, as_of AS fact_time, snapshot_id AS seq, value, value AS x FROM (
        SELECT entity, as_of, snapshot_id, 'balance' AS attribute, balance AS value FROM snapshots WHERE balance IS NOT NULL
        UNION ALL
        SELECT entity, as_of, snapshot_id, 'risk_score', risk_score FROM snapshots WHERE risk_score IS NOT NULL)
),
j AS (
    SELECT l.label_id AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 12 MONTH, l.label_time - INTERVAL 3 MONTH)
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    avg(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 3 MONTH) AS balance_mean_3,
    avg(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 12 MONTH) AS balance_mean_12,
    max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 3 MONTH) AS balance_max_3,
    max(j.x) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 12 MONTH) AS balance_max_12,
    last(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 3 MONTH) AS balance_last_3,
    last(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'balance' AND j.fact_time > l.label_time - INTERVAL 12 MONTH) AS balance_last_12,
    avg(j.x) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 3 MONTH) AS risk_score_mean_3,
    avg(j.x) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 12 MONTH) AS risk_score_mean_12,
    max(j.x) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 3 MONTH) AS risk_score_max_3,
    max(j.x) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 12 MONTH) AS risk_score_max_12,
    last(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 3 MONTH) AS risk_score_last_3,
    last(j.value ORDER BY j.fact_time, j.seq) FILTER (WHERE j.attribute = 'risk_score' AND j.fact_time > l.label_time - INTERVAL 12 MONTH) AS risk_score_last_12
FROM labels l
LEFT JOIN j ON j._lk = l.label_id
GROUP BY l.label_id, l.entity, l.label_time, l.target, l.campaign
