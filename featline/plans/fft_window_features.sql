-- Magnitudes of the first four positive-exponent Fourier coefficients of the 6-month balance series.
WITH labels AS (SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL),
f AS (SELECT entity, fact_time, fact_id, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END AS x FROM facts
      WHERE attribute = 'balance' AND entity IS NOT NULL AND fact_time IS NOT NULL),
p AS (
    SELECT l.label_id, f.x,
        (row_number() OVER (PARTITION BY l.label_id ORDER BY f.fact_time, f.fact_id) - 1)::DOUBLE AS j,
        count(*) OVER (PARTITION BY l.label_id) AS n
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time
        AND f.fact_time > l.label_time - INTERVAL 6 MONTH
    WHERE f.x IS NOT NULL
),
k AS (SELECT * FROM (VALUES (0), (1), (2), (3)) t(k)),
c AS (
    SELECT p.label_id, k.k, any_value(p.n) AS n,
        sqrt(pow(sum(p.x * cos(2 * pi() * k.k * p.j / p.n)), 2) + pow(sum(p.x * sin(2 * pi() * k.k * p.j / p.n)), 2)) AS mag
    FROM p, k GROUP BY p.label_id, k.k
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    max(c.mag) FILTER (WHERE c.k = 0 AND c.n > 0) AS balance_fft_abs0_6,
    max(c.mag) FILTER (WHERE c.k = 1 AND c.n > 1) AS balance_fft_abs1_6,
    max(c.mag) FILTER (WHERE c.k = 2 AND c.n > 2) AS balance_fft_abs2_6,
    max(c.mag) FILTER (WHERE c.k = 3 AND c.n > 3) AS balance_fft_abs3_6
FROM labels l LEFT JOIN c ON c.label_id = l.label_id
GROUP BY l.label_id, l.entity, l.label_time, l.target, l.campaign
