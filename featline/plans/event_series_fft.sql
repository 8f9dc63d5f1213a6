-- Direct O(n^2) positive-exponent DFT of every user's event values ordered by (ts, event_id, value).
WITH s AS (
    SELECT user_id, value AS x,
        (row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, value) - 1)::DOUBLE AS j,
        count(*) OVER (PARTITION BY user_id) AS n
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
),
k AS (SELECT DISTINCT user_id, j AS k, n FROM s)
SELECT k.user_id, k.k::BIGINT AS k,
    sum(s.x * cos(2 * pi() * s.j * k.k / k.n)) AS re,
    sum(s.x * sin(2 * pi() * s.j * k.k / k.n)) AS im
FROM k JOIN s ON s.user_id = k.user_id
GROUP BY k.user_id, k.k
