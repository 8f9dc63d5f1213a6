-- Per attribute and month, how often snapshots agree with the latest fact of their time.
WITH s AS (
    UNPIVOT (
        SELECT snapshot_id, entity, as_of, coalesce(balance::DOUBLE::VARCHAR, '') AS balance, coalesce(status::DOUBLE::VARCHAR, '') AS status,
            coalesce('=' || portfolio, '') AS portfolio, coalesce('=' || channel, '') AS channel,
            coalesce(risk_score::DOUBLE::VARCHAR, '') AS risk_score, coalesce(age::DOUBLE::VARCHAR, '') AS age
        FROM snapshots
    ) ON balance, status, portfolio, channel, risk_score, age INTO NAME attribute VALUE here
),
p AS (
    SELECT s.snapshot_id, s.attribute, s.as_of, s.here,
        arg_max(struct_pack(v := f.value), struct_pack(a := f.fact_time, b := f.fact_id)).v AS value
    FROM s LEFT JOIN facts f ON f.entity = s.entity AND f.attribute = s.attribute AND f.fact_time <= s.as_of GROUP BY ALL
),
c AS (
    SELECT attribute, date_trunc('month', as_of)::TIMESTAMP AS month, nullif(here, '') AS here,
        CASE WHEN attribute IN ('portfolio', 'channel') THEN '=' || value ELSE (CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END)::VARCHAR END AS log
    FROM p
)
SELECT attribute, month, count(*) AS n_snapshots,
    count(*) FILTER (WHERE here = log) AS n_equal,
    count(*) FILTER (WHERE here <> log) AS n_different,
    count(*) FILTER (WHERE here IS NOT NULL AND log IS NULL) AS n_snapshot_only,
    count(*) FILTER (WHERE here IS NULL AND log IS NOT NULL) AS n_fact_only,
    count(*) FILTER (WHERE here IS NULL AND log IS NULL) AS n_neither
FROM c GROUP BY attribute, month
