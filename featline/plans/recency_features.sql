-- Days since the latest balance, txn_amount and status fact before the label, and the history size.
WITH labels AS (SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL),
agg AS (
    SELECT l.label_id,
        max(f.fact_time) FILTER (WHERE f.attribute = 'balance') AS tb,
        max(f.fact_time) FILTER (WHERE f.attribute = 'txn_amount') AS tt,
        max(f.fact_time) FILTER (WHERE f.attribute = 'status') AS ts,
        count(f.fact_time) AS history_count
    FROM labels l LEFT JOIN facts f ON f.entity = l.entity AND f.fact_time < l.label_time
    GROUP BY l.label_id
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    (epoch_us(l.label_time) - epoch_us(a.tb)) / 86400000000.0 AS balance_days_since,
    (epoch_us(l.label_time) - epoch_us(a.tt)) / 86400000000.0 AS txn_amount_days_since,
    (epoch_us(l.label_time) - epoch_us(a.ts)) / 86400000000.0 AS status_days_since,
    a.history_count
FROM labels l JOIN agg a USING (label_id)
