-- Latest fact per entity and attribute by (fact_time, fact_id), and the number of timed facts.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY entity, attribute ORDER BY fact_time DESC, fact_id DESC) AS rn,
        count(*) OVER (PARTITION BY entity, attribute) AS n_facts
    FROM facts WHERE entity IS NOT NULL AND attribute IS NOT NULL AND fact_time IS NOT NULL
)
SELECT entity, attribute, fact_id, value, fact_time, n_facts FROM r WHERE rn = 1
