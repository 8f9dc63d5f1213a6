-- Age (continuous) and balance (categorical) over day windows of 30 to 720 days.
WITH labels AS (
    SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL
),
f AS (
    SELECT entity, attribute, fact_time, fact_id AS seq, v AS value, CASE WHEN attribute IN ('age') THEN CASE WHEN regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(v) AS DOUBLE)) THEN TRY_CAST(trim(v) AS DOUBLE) END END AS x
    FROM (SELECT *, value AS v FROM facts
          WHERE attribute IN ('age', 'balance') AND entity IS NOT NULL AND fact_time IS NOT NULL)
),
j AS (
    SELECT l.label_id AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 180 DAY, l.label_time - INTERVAL 30 DAY, l.label_time - INTERVAL 360 DAY, l.label_time - INTERVAL 60 DAY, l.label_time - INTERVAL 720 DAY, l.label_time - INTERVAL 90 DAY)
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    sum(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 30 DAY) AS age_sum_30d,
    sum(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 60 DAY) AS age_sum_60d,
    sum(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 90 DAY) AS age_sum_90d,
    sum(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 180 DAY) AS age_sum_180d,
    sum(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 360 DAY) AS age_sum_360d,
    sum(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 720 DAY) AS age_sum_720d,
    min(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 30 DAY) AS age_min_30d,
    min(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 60 DAY) AS age_min_60d,
    min(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 90 DAY) AS age_min_90d,
    min(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 180 DAY) AS age_min_180d,
    min(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 360 DAY) AS age_min_360d,
    min(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 720 DAY) AS age_min_720d,
    max(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 30 DAY) AS age_max_30d,
    max(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 60 DAY) AS age_max_60d,
    max(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 90 DAY) AS age_max_90d,
    max(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 180 DAY) AS age_max_180d,
    max(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 360 DAY) AS age_max_360d,
    max(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 720 DAY) AS age_max_720d,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 30 DAY) AS age_stddev_30d,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 60 DAY) AS age_stddev_60d,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 90 DAY) AS age_stddev_90d,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 180 DAY) AS age_stddev_180d,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 360 DAY) AS age_stddev_360d,
    stddev_samp(j.x) FILTER (WHERE j.attribute = 'age' AND j.fact_time > l.label_time - INTERVAL 720 DAY) AS age_stddev_720d,
    CAST(NULL AS DOUBLE) AS balance_sum_30d,
    CAST(NULL AS DOUBLE) AS balance_sum_60d,
    CAST(NULL AS DOUBLE) AS balance_sum_90d,
    CAST(NULL AS DOUBLE) AS balance_sum_180d,
    CAST(NULL AS DOUBLE) AS balance_sum_360d,
    CAST(NULL AS DOUBLE) AS balance_sum_720d,
    CAST(NULL AS DOUBLE) AS balance_min_30d,
    CAST(NULL AS DOUBLE) AS balance_min_60d,
    CAST(NULL AS DOUBLE) AS balance_min_90d,
    CAST(NULL AS DOUBLE) AS balance_min_180d,
    CAST(NULL AS DOUBLE) AS balance_min_360d,
    CAST(NULL AS DOUBLE) AS balance_min_720d,
    CAST(NULL AS DOUBLE) AS balance_max_30d,
    CAST(NULL AS DOUBLE) AS balance_max_60d,
    CAST(NULL AS DOUBLE) AS balance_max_90d,
    CAST(NULL AS DOUBLE) AS balance_max_180d,
    CAST(NULL AS DOUBLE) AS balance_max_360d,
    CAST(NULL AS DOUBLE) AS balance_max_720d,
    CAST(NULL AS DOUBLE) AS balance_stddev_30d,
    CAST(NULL AS DOUBLE) AS balance_stddev_60d,
    CAST(NULL AS DOUBLE) AS balance_stddev_90d,
    CAST(NULL AS DOUBLE) AS balance_stddev_180d,
    CAST(NULL AS DOUBLE) AS balance_stddev_360d,
    CAST(NULL AS DOUBLE) AS balance_stddev_720d
FROM labels l
LEFT JOIN j ON j._lk = l.label_id
GROUP BY l.label_id, l.entity, l.label_time, l.target, l.campaign
