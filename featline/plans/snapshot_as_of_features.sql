-- The latest snapshot (by as_of, then snapshot_id) strictly before each label.
WITH labels AS (SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL),
ranked AS (
    SELECT l.label_id, s.snapshot_id, s.as_of, s.balance, s.status, s.portfolio, s.risk_score,
        row_number() OVER (PARTITION BY l.label_id ORDER BY s.as_of DESC, s.snapshot_id DESC) AS rn
    FROM labels l JOIN snapshots s ON s.entity = l.entity AND s.as_of < l.label_time
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    r.snapshot_id, r.as_of, r.balance, r.status, r.portfolio, r.risk_score
FROM labels l LEFT JOIN ranked r ON r.label_id = l.label_id AND r.rn = 1
