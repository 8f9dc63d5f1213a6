-- Accounts at each month start whose latest status is not 90, and when it turns 90 within six months.
WITH s AS (
    SELECT entity, fact_time, arg_max(struct_pack(v := value), fact_id).v AS value FROM facts
    WHERE attribute = 'status' AND entity IS NOT NULL AND fact_time IS NOT NULL GROUP BY entity, fact_time
),
m AS (SELECT unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH)) AS label_time),
l AS (
    SELECT s.entity, m.label_time FROM s JOIN m ON s.fact_time < m.label_time GROUP BY ALL
    HAVING arg_max(struct_pack(v := s.value), s.fact_time).v IS DISTINCT FROM '90'
)
SELECT l.entity, l.label_time, CASE WHEN min(s.fact_time) IS NULL THEN 0 ELSE 1 END AS target, min(s.fact_time) AS event_time
FROM l LEFT JOIN s ON s.entity = l.entity AND s.value = '90' AND s.fact_time >= l.label_time
    AND s.fact_time < l.label_time + INTERVAL 6 MONTH
GROUP BY l.entity, l.label_time
