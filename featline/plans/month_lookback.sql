-- Window starts: the label time minus 1, 2, 6 and 18 calendar months, clamped to month end.
SELECT label_id, label_time,
    label_time - INTERVAL 1 MONTH AS start_1,
    label_time - INTERVAL 2 MONTH AS start_2,
    label_time - INTERVAL 6 MONTH AS start_6,
    label_time - INTERVAL 18 MONTH AS start_18
FROM spine WHERE label_time IS NOT NULL
