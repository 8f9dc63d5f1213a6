-- Geometric mean of every user's event values with the zero and sign rules.
SELECT user_id,
    CASE WHEN count(*) FILTER (WHERE value = 0) > 0 THEN 0.0
         WHEN count(*) FILTER (WHERE value < 0) % 2 = 1 THEN CASE WHEN count(value) = 1 THEN min(value) END
         ELSE exp(avg(ln(abs(value)))) END AS geomean,
    count(value) AS n_values,
    count(*) FILTER (WHERE value = 0) AS n_zero,
    count(*) FILTER (WHERE value < 0) AS n_negative
FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL
GROUP BY user_id
