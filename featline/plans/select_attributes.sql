-- Flagship-attribute facts with entity and time, and their numeric value.
SELECT fact_id, entity, attribute, value, fact_time, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END AS value_num
FROM facts WHERE attribute IN ('status', 'balance') AND entity IS NOT NULL AND fact_time IS NOT NULL
