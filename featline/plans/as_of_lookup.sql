-- Latest balance and status fact (by time, then fact_id) in the 30 days before each label.
WITH labels AS (SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL),
agg AS (
    SELECT l.label_id,
        last(f.value ORDER BY f.fact_time, f.fact_id) FILTER (WHERE f.attribute = 'balance') AS balance_asof,
        max(f.fact_time) FILTER (WHERE f.attribute = 'balance') AS balance_asof_time,
        last(f.value ORDER BY f.fact_time, f.fact_id) FILTER (WHERE f.attribute = 'status') AS status_asof,
        max(f.fact_time) FILTER (WHERE f.attribute = 'status') AS status_asof_time
    FROM labels l LEFT JOIN facts f ON f.entity = l.entity AND f.fact_time < l.label_time
        AND f.fact_time > l.label_time - INTERVAL 30 DAY AND f.attribute IN ('balance', 'status')
    GROUP BY l.label_id
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    a.balance_asof, a.balance_asof_time, a.status_asof, a.status_asof_time
FROM labels l JOIN agg a USING (label_id)
