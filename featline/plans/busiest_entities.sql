-- The 100 entities with the most fact rows.
WITH per AS (
    SELECT entity, count(*) AS n_rows, count(DISTINCT attribute) AS n_attributes
    FROM facts WHERE entity IS NOT NULL GROUP BY entity
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, entity) AS INTEGER) AS rank, entity, n_rows, n_attributes,
    n_rows / (SELECT count(*) FROM facts WHERE entity IS NOT NULL) AS share
FROM per ORDER BY n_rows DESC, entity LIMIT 100
