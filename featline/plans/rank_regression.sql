-- Least squares of 0-based value rank on value per entity and attribute (balance, txn_amount).
WITH v AS (
    SELECT entity, attribute, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END AS x FROM facts
    WHERE attribute IN ('balance', 'txn_amount') AND entity IS NOT NULL
),
r AS (
    SELECT entity, attribute, x, (row_number() OVER (PARTITION BY entity, attribute ORDER BY x) - 1)::DOUBLE AS y
    FROM v WHERE x IS NOT NULL
)
SELECT entity, attribute, count(*) AS n,
    CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) >= 2 THEN regr_r2(y, x) END AS r2
FROM r GROUP BY entity, attribute
