-- Newest fact of every instant, rows where the value changes, and the next change.
WITH newest AS (
    SELECT DISTINCT ON (entity, attribute, fact_time) entity, attribute, fact_time, value
    FROM facts WHERE entity IS NOT NULL AND attribute IS NOT NULL AND fact_time IS NOT NULL
    ORDER BY entity, attribute, fact_time, fact_id DESC
),
marked AS (
    SELECT *, lag(value) OVER s AS before, row_number() OVER s AS n
    FROM newest WINDOW s AS (PARTITION BY entity, attribute ORDER BY fact_time)
)
SELECT entity, attribute, fact_time AS valid_from,
    lead(fact_time) OVER (PARTITION BY entity, attribute ORDER BY fact_time) AS valid_to, value
FROM marked WHERE n = 1 OR value IS DISTINCT FROM before
