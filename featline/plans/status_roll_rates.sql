-- Per month, accounts by their status at its start and at the next month's start.
WITH s AS (
    SELECT entity, fact_time, arg_max(struct_pack(v := value), fact_id).v AS value FROM facts
    WHERE attribute = 'status' AND entity IS NOT NULL AND fact_time IS NOT NULL GROUP BY entity, fact_time
),
m AS (SELECT unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS month),
h AS (
    SELECT s.entity, m.month, arg_max(struct_pack(v := s.value), s.fact_time).v AS status
    FROM s JOIN m ON s.fact_time < m.month GROUP BY ALL
),
c AS (
    SELECT a.month, a.status AS from_status, b.status AS to_status, count(*) AS n_entities
    FROM h a JOIN h b ON b.entity = a.entity AND b.month = a.month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT *, n_entities / sum(n_entities) OVER (PARTITION BY month, from_status) AS share FROM c
