-- Fact rows of any attribute and value per label window.
WITH labels AS (SELECT * FROM spine WHERE entity IS NOT NULL AND label_time IS NOT NULL)
SELECT l.label_id, l.entity, l.label_time, l.target, l.campaign,
    count(f.fact_time) FILTER (WHERE f.fact_time > l.label_time - INTERVAL 1 MONTH) AS n_1,
    count(f.fact_time) FILTER (WHERE f.fact_time > l.label_time - INTERVAL 2 MONTH) AS n_2,
    count(f.fact_time) FILTER (WHERE f.fact_time > l.label_time - INTERVAL 6 MONTH) AS n_6,
    count(f.fact_time) AS n_18
FROM labels l
LEFT JOIN facts f ON f.entity = l.entity AND f.fact_time < l.label_time AND f.fact_time > l.label_time - INTERVAL 18 MONTH
GROUP BY l.label_id, l.entity, l.label_time, l.target, l.campaign
