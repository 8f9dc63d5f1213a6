-- Value changes of status and channel over 1, 2 and 8 months.
WITH labels AS (
    SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL
),
f AS (
    SELECT entity, attribute, fact_time, fact_id AS seq, v AS value, CAST(NULL AS DOUBLE) AS x
    FROM (SELECT *, value AS v FROM facts
          WHERE attribute IN ('status', 'channel') AND entity IS NOT NULL AND fact_time IS NOT NULL)
),
j AS (
    SELECT l.label_id AS _lk, l.label_time, f.attribute, f.fact_time, f.seq, f.value, f.x
    FROM labels l JOIN f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > least(l.label_time - INTERVAL 1 MONTH, l.label_time - INTERVAL 2 MONTH, l.label_time - INTERVAL 8 MONTH)
)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    coalesce(coalesce(len(list_filter(range(1, len(list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.value IS NOT NULL))), lambda i: (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.value IS NOT NULL))[i + 1] <> (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.value IS NOT NULL))[i])), 0), 0) AS status_num_flips_1,
    coalesce(coalesce(len(list_filter(range(1, len(list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH AND j.value IS NOT NULL))), lambda i: (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH AND j.value IS NOT NULL))[i + 1] <> (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 2 MONTH AND j.value IS NOT NULL))[i])), 0), 0) AS status_num_flips_2,
    coalesce(coalesce(len(list_filter(range(1, len(list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 8 MONTH AND j.value IS NOT NULL))), lambda i: (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 8 MONTH AND j.value IS NOT NULL))[i + 1] <> (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'status' AND j.fact_time > l.label_time - INTERVAL 8 MONTH AND j.value IS NOT NULL))[i])), 0), 0) AS status_num_flips_8,
    coalesce(coalesce(len(list_filter(range(1, len(list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.value IS NOT NULL))), lambda i: (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.value IS NOT NULL))[i + 1] <> (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 1 MONTH AND j.value IS NOT NULL))[i])), 0), 0) AS channel_num_flips_1,
    coalesce(coalesce(len(list_filter(range(1, len(list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 2 MONTH AND j.value IS NOT NULL))), lambda i: (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 2 MONTH AND j.value IS NOT NULL))[i + 1] <> (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 2 MONTH AND j.value IS NOT NULL))[i])), 0), 0) AS channel_num_flips_2,
    coalesce(coalesce(len(list_filter(range(1, len(list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 8 MONTH AND j.value IS NOT NULL))), lambda i: (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 8 MONTH AND j.value IS NOT NULL))[i + 1] <> (list(j.value ORDER BY j.fact_time, j.seq, j.value) FILTER (WHERE j.attribute = 'channel' AND j.fact_time > l.label_time - INTERVAL 8 MONTH AND j.value IS NOT NULL))[i])), 0), 0) AS channel_num_flips_8
FROM labels l
LEFT JOIN j ON j._lk = l.label_id
GROUP BY l.label_id, l.entity, l.label_time, l.target, l.campaign
