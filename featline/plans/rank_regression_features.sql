-- Rank-on-value regression of balance values in the 6 months before each label.
WITH labels AS (SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL),
f AS (SELECT entity, fact_time, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END AS x FROM facts
      WHERE attribute = 'balance' AND entity IS NOT NULL AND fact_time IS NOT NULL),
r AS (
    SELECT l.label_id, f.x,
        (row_number() OVER (PARTITION BY l.label_id ORDER BY f.x) - 1)::DOUBLE AS y
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time
        AND f.fact_time > l.label_time - INTERVAL 6 MONTH
    WHERE f.x IS NOT NULL
),
fit AS (
    SELECT label_id,
        CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS balance_rank_slope_6,
        CASE WHEN count(DISTINCT x) >= 2 THEN regr_r2(y, x) END AS balance_rank_r2_6
    FROM r GROUP BY label_id
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign, fit.balance_rank_slope_6, fit.balance_rank_r2_6
FROM labels l LEFT JOIN fit USING (label_id)
