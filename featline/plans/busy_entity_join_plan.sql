-- Real pairs of labels and facts, counted, and the distinct months among them.
WITH labels AS (
    SELECT row_number() OVER () AS n, * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL
),
bs AS (SELECT entity, attribute, fact_time FROM facts WHERE attribute IN ('balance', 'status') AND fact_time IS NOT NULL),
pairs AS (
    SELECT l.entity, l.label_id, bs.attribute, date_trunc('month', bs.fact_time) AS month
    FROM labels l JOIN bs ON bs.entity = l.entity AND bs.fact_time < l.label_time
        AND bs.fact_time > l.label_time - INTERVAL 18 MONTH
),
counted AS (
    SELECT e.entity, e.n_labels,
        (SELECT count(*) FROM bs WHERE bs.entity = e.entity) AS n_facts,
        (SELECT count(*) FROM pairs p WHERE p.entity = e.entity) AS pair_rows,
        (SELECT count(*) FROM (SELECT DISTINCT label_id, attribute, month FROM pairs p WHERE p.entity = e.entity)) AS months
    FROM (SELECT entity, count(*) AS n_labels FROM labels GROUP BY entity) e
)
SELECT entity, n_labels, n_facts, pair_rows, n_facts + months AS bucket_rows,
    CASE WHEN pair_rows <= n_facts + months THEN 'pair' ELSE 'sweep' END AS strategy
FROM counted
