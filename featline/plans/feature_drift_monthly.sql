-- Spread of the 6-month mean balance across labels, per calendar month of the label time.
WITH labels AS (SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL),
f AS (SELECT entity, fact_time, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END AS x FROM facts
      WHERE attribute = 'balance' AND entity IS NOT NULL AND fact_time IS NOT NULL),
per_label AS (
    SELECT l.label_id, l.label_time, avg(f.x) AS f
    FROM labels l LEFT JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time
        AND f.fact_time > l.label_time - INTERVAL 6 MONTH
    GROUP BY l.label_id, l.label_time
)
SELECT date_trunc('month', label_time)::TIMESTAMP AS label_month, count(*) AS n_labels, count(f) AS n_with_value,
    avg(f) AS avg_f, min(f) AS min_f, max(f) AS max_f
FROM per_label GROUP BY 1
