-- Share of accounts of the label's portfolio with at most its balance, at the start of the label's month.
WITH labels AS (SELECT *, date_trunc('month', label_time)::TIMESTAMP AS t FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL),
m AS (SELECT DISTINCT t FROM labels),
h AS (
    SELECT f.entity, m.t, f.attribute, arg_max(struct_pack(v := f.value), struct_pack(a := f.fact_time, b := f.fact_id)).v AS value
    FROM facts f JOIN m ON f.fact_time < m.t WHERE f.attribute IN ('balance', 'portfolio') AND f.entity IS NOT NULL GROUP BY ALL
),
r AS (
    SELECT b.entity, b.t, p.value AS portfolio, CASE WHEN regexp_full_match(trim(b.value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(b.value) AS DOUBLE)) THEN TRY_CAST(trim(b.value) AS DOUBLE) END AS balance
    FROM h b JOIN h p ON p.entity = b.entity AND p.t = b.t AND p.attribute = 'portfolio'
    WHERE b.attribute = 'balance' AND p.value IS NOT NULL
),
k AS (
    SELECT *, count(*) OVER (PARTITION BY t, portfolio) AS n_peers, cume_dist() OVER (PARTITION BY t, portfolio ORDER BY balance) AS balance_rank
    FROM r WHERE balance IS NOT NULL
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign, k.portfolio, k.balance, k.n_peers, k.balance_rank
FROM labels l LEFT JOIN k ON k.entity = l.entity AND k.t = l.t
