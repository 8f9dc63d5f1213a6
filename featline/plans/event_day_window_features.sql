-- Click and purchase activity in the 1 and 7 days before each purchase event.
WITH labels AS (
    SELECT event_id, user_id AS entity, ts AS label_time, row_number() OVER () AS _key FROM events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL
),
f AS (
    SELECT user_id AS entity, event_type AS attribute, ts AS fact_time, event_id AS seq, value, value AS x
    FROM events WHERE event_type IN ('click', 'purchase') AND user_id IS NOT NULL AND ts IS NOT NULL
),
j AS (
    SELECT l._key AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 1 DAY, l.label_time - INTERVAL 7 DAY)
)
SELECT l.event_id, l.entity AS user_id, l.label_time AS ts,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'click' AND j.fact_time > l.label_time - INTERVAL 1 DAY), 0) AS click_count_1d,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'click' AND j.fact_time > l.label_time - INTERVAL 7 DAY), 0) AS click_count_7d,
    sum(j.x) FILTER (WHERE j.attribute = 'click' AND j.fact_time > l.label_time - INTERVAL 1 DAY) AS click_sum_1d,
    sum(j.x) FILTER (WHERE j.attribute = 'click' AND j.fact_time > l.label_time - INTERVAL 7 DAY) AS click_sum_7d,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'purchase' AND j.fact_time > l.label_time - INTERVAL 1 DAY), 0) AS purchase_count_1d,
    coalesce(count(j.value) FILTER (WHERE j.attribute = 'purchase' AND j.fact_time > l.label_time - INTERVAL 7 DAY), 0) AS purchase_count_7d,
    sum(j.x) FILTER (WHERE j.attribute = 'purchase' AND j.fact_time > l.label_time - INTERVAL 1 DAY) AS purchase_sum_1d,
    sum(j.x) FILTER (WHERE j.attribute = 'purchase' AND j.fact_time > l.label_time - INTERVAL 7 DAY) AS purchase_sum_7d
FROM labels l
LEFT JOIN j ON j._lk = l._key
GROUP BY l._key, l.event_id, l.entity, l.label_time
