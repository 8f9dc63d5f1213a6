-- For each transaction fact, the entity's strictly earlier facts of the previous month.
WITH labels AS (
    SELECT DISTINCT ON (fact_id) fact_id, entity, fact_time AS label_time FROM facts
    WHERE attribute = 'txn_amount' AND entity IS NOT NULL AND fact_time IS NOT NULL
),
f AS (SELECT entity, attribute, fact_time, fact_id, value, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END AS x FROM facts
      WHERE attribute IN ('txn_amount', 'balance') AND entity IS NOT NULL AND fact_time IS NOT NULL)
SELECT l.fact_id, l.entity, l.label_time AS fact_time,
    count(f.value) FILTER (WHERE f.attribute = 'txn_amount') AS txn_count_1,
    sum(f.x) FILTER (WHERE f.attribute = 'txn_amount') AS txn_sum_1,
    last(f.value ORDER BY f.fact_time, f.fact_id) FILTER (WHERE f.attribute = 'balance') AS balance_last_1
FROM labels l LEFT JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time
    AND f.fact_time > l.label_time - INTERVAL 1 MONTH
GROUP BY l.fact_id, l.entity, l.label_time
