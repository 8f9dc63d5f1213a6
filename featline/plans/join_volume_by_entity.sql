-- Labels, balance/status facts and 18-month label-fact pairs per entity.
WITH labels AS (SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL),
bs AS (SELECT entity, fact_time FROM facts WHERE attribute IN ('balance', 'status') AND fact_time IS NOT NULL),
per_label AS (
    SELECT l.label_id, l.entity, count(bs.fact_time) AS n_pairs
    FROM labels l LEFT JOIN bs ON bs.entity = l.entity AND bs.fact_time < l.label_time
        AND bs.fact_time > l.label_time - INTERVAL 18 MONTH
    GROUP BY l.label_id, l.entity
)
SELECT p.entity, count(*) AS n_labels,
    coalesce((SELECT count(*) FROM bs WHERE bs.entity = p.entity), 0) AS n_facts,
    sum(p.n_pairs)::BIGINT AS n_pairs
FROM per_label p GROUP BY p.entity
