-- Each fact_id with a problem, once per problem, with its number of delivered copies.
WITH per AS (
    SELECT fact_id, any_value(entity) AS entity, any_value(attribute) AS attribute, any_value(value) AS value,
        any_value(fact_time) AS fact_time, count(*) AS copies
    FROM facts GROUP BY fact_id
),
p AS (
    SELECT *, unnest([
        CASE WHEN entity IS NULL OR entity = '' OR regexp_matches(entity, '^\s|\s$') THEN 'entity' END,
        CASE WHEN fact_time IS NULL THEN 'time' END,
        CASE WHEN value IS NULL THEN 'value' END,
        CASE WHEN attribute IS NULL OR attribute NOT IN ('balance', 'txn_amount', 'status', 'channel', 'risk_score', 'login_count', 'portfolio', 'age') THEN 'attribute' END,
        CASE WHEN attribute IN ('balance', 'txn_amount', 'risk_score', 'login_count', 'age') AND value IS NOT NULL
                  AND (CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) IS NULL THEN 'numeric' END
    ]) AS problem FROM per
)
SELECT fact_id, problem, entity, attribute, value, copies FROM p WHERE problem IS NOT NULL
