-- One row per fact_id among rows with an entity and a time (copies are identical).
SELECT DISTINCT ON (fact_id) fact_id, entity, attribute, value, fact_time, ingested_at, source
FROM facts WHERE entity IS NOT NULL AND fact_time IS NOT NULL
