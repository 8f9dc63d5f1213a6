-- Whole-history summary of every (entity, attribute) series.
SELECT entity, attribute, count(*) AS n_rows, count(value) AS n_values, count(CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) AS n_numeric,
    min(fact_time) AS first_time, max(fact_time) AS last_time,
    first(value ORDER BY fact_time, fact_id) FILTER (WHERE fact_time IS NOT NULL) AS first_value,
    last(value ORDER BY fact_time, fact_id) FILTER (WHERE fact_time IS NOT NULL) AS last_value,
    min(CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) AS min_num, max(CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) AS max_num, avg(CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) AS mean_num
FROM facts WHERE entity IS NOT NULL AND attribute IS NOT NULL
GROUP BY entity, attribute
