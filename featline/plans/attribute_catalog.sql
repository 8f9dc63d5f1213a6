-- Profile of each exact attribute text in the fact log.
SELECT attribute, count(*) AS n_rows, count(DISTINCT entity) AS n_entities,
    count(*) FILTER (WHERE value IS NULL) AS n_null_values,
    count(CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) AS n_numeric,
    CASE WHEN count(value) > 0 THEN count(CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) / count(value) END AS numeric_share,
    min(fact_time) AS first_time, max(fact_time) AS last_time
FROM facts GROUP BY attribute
