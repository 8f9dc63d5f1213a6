-- Each feature over the labels with a target, then its means and its correlation.
WITH labels AS (
    SELECT row_number() OVER () AS n, * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL AND target IN (0, 1)
),
f AS (
    SELECT entity, attribute, fact_time,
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
    SELECT l.n, l.target, s.attribute, s.w, sum(x) AS f1, min(x) AS f2, max(x) AS f3, stddev_samp(x) AS f4
    FROM labels l CROSS JOIN slots s
    LEFT JOIN f ON f.entity = l.entity AND f.attribute = s.attribute
        AND f.fact_time < l.label_time AND f.fact_time > l.label_time - to_months(s.w)
    GROUP BY ALL
),
long AS (
    SELECT target, attribute, w, 'sum' AS aggregate, f1 AS x FROM v
    UNION ALL SELECT target, attribute, w, 'min', f2 FROM v
    UNION ALL SELECT target, attribute, w, 'max', f3 FROM v
    UNION ALL SELECT target, attribute, w, 'stddev', f4 FROM v
)
SELECT attribute, aggregate, w::INTEGER AS window_months, count(*) AS n_labels, count(x) AS n_filled,
    avg(x) FILTER (WHERE target = 0) AS mean_0, avg(x) FILTER (WHERE target = 1) AS mean_1,
    CASE WHEN max(x) - min(x) > 1e-9 * greatest(1, max(abs(x)))
              AND count(x) FILTER (WHERE target = 0) > 0 AND count(x) FILTER (WHERE target = 1) > 0
         THEN corr(x, target) END AS corr
FROM long GROUP BY ALL
