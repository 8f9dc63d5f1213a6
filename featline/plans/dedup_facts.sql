-- One row per fact_id; copies of a delivery are identical.
SELECT DISTINCT ON (fact_id) fact_id, entity, attribute, value, fact_time, ingested_at, source FROM facts
