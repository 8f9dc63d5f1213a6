-- Age in days of the newest numeric status and balance fact in each of the label's windows.
WITH f AS (SELECT entity, attribute, fact_time FROM facts WHERE attribute IN ('status', 'balance') AND CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END IS NOT NULL)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    (epoch_us(l.label_time) - epoch_us(max(f.fact_time) FILTER (WHERE f.attribute = 'status' AND f.fact_time > l.label_time - INTERVAL 1 MONTH))) / 86400000000.0 AS status_age_1,
    (epoch_us(l.label_time) - epoch_us(max(f.fact_time) FILTER (WHERE f.attribute = 'status' AND f.fact_time > l.label_time - INTERVAL 2 MONTH))) / 86400000000.0 AS status_age_2,
    (epoch_us(l.label_time) - epoch_us(max(f.fact_time) FILTER (WHERE f.attribute = 'status' AND f.fact_time > l.label_time - INTERVAL 6 MONTH))) / 86400000000.0 AS status_age_6,
    (epoch_us(l.label_time) - epoch_us(max(f.fact_time) FILTER (WHERE f.attribute = 'status' AND f.fact_time > l.label_time - INTERVAL 18 MONTH))) / 86400000000.0 AS status_age_18,
    (epoch_us(l.label_time) - epoch_us(max(f.fact_time) FILTER (WHERE f.attribute = 'balance' AND f.fact_time > l.label_time - INTERVAL 1 MONTH))) / 86400000000.0 AS balance_age_1,
    (epoch_us(l.label_time) - epoch_us(max(f.fact_time) FILTER (WHERE f.attribute = 'balance' AND f.fact_time > l.label_time - INTERVAL 2 MONTH))) / 86400000000.0 AS balance_age_2,
    (epoch_us(l.label_time) - epoch_us(max(f.fact_time) FILTER (WHERE f.attribute = 'balance' AND f.fact_time > l.label_time - INTERVAL 6 MONTH))) / 86400000000.0 AS balance_age_6,
    (epoch_us(l.label_time) - epoch_us(max(f.fact_time) FILTER (WHERE f.attribute = 'balance' AND f.fact_time > l.label_time - INTERVAL 18 MONTH))) / 86400000000.0 AS balance_age_18
FROM spine l LEFT JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > l.label_time - INTERVAL 18 MONTH
WHERE l.entity IS NOT NULL AND l.label_time IS NOT NULL
GROUP BY l.label_id, l.entity, l.label_time, l.target, l.campaign
