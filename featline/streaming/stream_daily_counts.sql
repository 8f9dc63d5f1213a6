-- Rows, distinct fact ids and distinct entities per attribute and calendar day of fact time.
SELECT attribute, CAST(fact_time AS DATE) AS day, count(*) AS n_rows,
    count(DISTINCT fact_id) AS n_fact_ids, count(DISTINCT entity) AS n_entities
FROM facts WHERE fact_time IS NOT NULL GROUP BY 1, 2
