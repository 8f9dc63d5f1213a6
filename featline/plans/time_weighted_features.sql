-- Mean balance over the time it was held in each of the label's windows, and that time in days.
WITH n AS (SELECT entity, fact_time, fact_id, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END AS x FROM facts
    WHERE attribute = 'balance' AND entity IS NOT NULL AND fact_time IS NOT NULL),
f AS (SELECT entity, fact_time AS a, arg_max(x, fact_id) AS x FROM n WHERE x IS NOT NULL GROUP BY ALL),
h AS (SELECT *, lead(a) OVER (PARTITION BY entity ORDER BY a) AS b FROM f),
d AS (
    SELECT l.label_id, h.x,
        greatest(0, epoch_us(least(l.label_time, coalesce(h.b, l.label_time))) - epoch_us(greatest(h.a, l.label_time - INTERVAL 1 MONTH))) / 86400000000.0 AS d1,
        greatest(0, epoch_us(least(l.label_time, coalesce(h.b, l.label_time))) - epoch_us(greatest(h.a, l.label_time - INTERVAL 2 MONTH))) / 86400000000.0 AS d2,
        greatest(0, epoch_us(least(l.label_time, coalesce(h.b, l.label_time))) - epoch_us(greatest(h.a, l.label_time - INTERVAL 6 MONTH))) / 86400000000.0 AS d6,
        greatest(0, epoch_us(least(l.label_time, coalesce(h.b, l.label_time))) - epoch_us(greatest(h.a, l.label_time - INTERVAL 18 MONTH))) / 86400000000.0 AS d18
    FROM spine l JOIN h ON h.entity = l.entity AND h.a < l.label_time
),
t AS (
    SELECT label_id,
        sum(d1) AS t1, sum(x * d1) AS s1,
        sum(d2) AS t2, sum(x * d2) AS s2,
        sum(d6) AS t6, sum(x * d6) AS s6,
        sum(d18) AS t18, sum(x * d18) AS s18
    FROM d GROUP BY label_id
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    CASE WHEN t.t1 > 0 THEN t.s1 / t.t1 END AS balance_avg_1,
    CASE WHEN t.t2 > 0 THEN t.s2 / t.t2 END AS balance_avg_2,
    CASE WHEN t.t6 > 0 THEN t.s6 / t.t6 END AS balance_avg_6,
    CASE WHEN t.t18 > 0 THEN t.s18 / t.t18 END AS balance_avg_18,
    coalesce(t.t1, 0) AS held_days_1,
    coalesce(t.t2, 0) AS held_days_2,
    coalesce(t.t6, 0) AS held_days_6,
    coalesce(t.t18, 0) AS held_days_18
FROM spine l LEFT JOIN t USING (label_id)
WHERE l.entity IS NOT NULL AND l.label_time IS NOT NULL
