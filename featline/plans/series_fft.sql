-- Direct O(n^2) positive-exponent DFT of every balance and login_count series.
WITH v AS (
    SELECT entity, attribute, fact_time, fact_id, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END AS x FROM facts
    WHERE attribute IN ('balance', 'login_count') AND entity IS NOT NULL AND fact_time IS NOT NULL
),
s AS (
    SELECT entity, attribute, x,
        (row_number() OVER (PARTITION BY entity, attribute ORDER BY fact_time, fact_id) - 1)::DOUBLE AS j,
        count(*) OVER (PARTITION BY entity, attribute) AS n
    FROM v WHERE x IS NOT NULL
),
k AS (SELECT DISTINCT entity, attribute, j AS k, n FROM s)
SELECT k.entity, k.attribute, k.k::BIGINT AS k,
    sum(s.x * cos(2 * pi() * s.j * k.k / k.n)) AS re,
    sum(s.x * sin(2 * pi() * s.j * k.k / k.n)) AS im
FROM k JOIN s ON s.entity = k.entity AND s.attribute = k.attribute
GROUP BY k.entity, k.attribute, k.k
