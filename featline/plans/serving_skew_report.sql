-- Each feature twice: from all facts, and from those that had arrived before the label.
WITH labels AS (
    SELECT row_number() OVER () AS n, * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL
),
f AS (
    SELECT entity, attribute, fact_time, ingested_at,
           CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
                THEN TRY_CAST(trim(value) AS DOUBLE) END AS x
    FROM facts
    WHERE attribute IN ('status', 'balance') AND entity IS NOT NULL AND fact_time IS NOT NULL
),
slots AS (
    SELECT attribute, w FROM (VALUES ('status'), ('balance')) a(attribute), (VALUES (1), (2), (6), (18)) v(w)
),
v AS (
    SELECT l.n, s.attribute, s.w,
        sum(x) AS t1, min(x) AS t2, max(x) AS t3, stddev_samp(x) AS t4,
        sum(x) FILTER (WHERE ingested_at < label_time) AS s1, min(x) FILTER (WHERE ingested_at < label_time) AS s2,
        max(x) FILTER (WHERE ingested_at < label_time) AS s3, stddev_samp(x) FILTER (WHERE ingested_at < label_time) AS s4
    FROM labels l CROSS JOIN slots s
    LEFT JOIN f ON f.entity = l.entity AND f.attribute = s.attribute
        AND f.fact_time < l.label_time AND f.fact_time > l.label_time - to_months(s.w)
    GROUP BY ALL
),
long AS (
    SELECT attribute, w, 'sum' AS aggregate, t1 AS t, s1 AS s FROM v
    UNION ALL SELECT attribute, w, 'min', t2, s2 FROM v
    UNION ALL SELECT attribute, w, 'max', t3, s3 FROM v
    UNION ALL SELECT attribute, w, 'stddev', t4, s4 FROM v
)
SELECT attribute, aggregate, w::INTEGER AS window_months, count(*) AS n_labels, count(t) AS n_trained, count(s) AS n_served,
    count(*) FILTER (WHERE (t IS NULL) <> (s IS NULL) OR abs(t - s) > 1e-6 * greatest(1, abs(t))) AS n_changed
FROM long GROUP BY ALL
