-- Labels with balance or status facts ingested on or after 2024-07-01 inside their 18-month window.
SELECT l.label_id, count(*) AS n_late
FROM spine l JOIN facts f ON f.entity = l.entity AND f.fact_time < l.label_time
    AND f.fact_time > l.label_time - INTERVAL 18 MONTH
WHERE l.entity IS NOT NULL AND l.label_time IS NOT NULL
  AND f.ingested_at >= TIMESTAMP '2024-07-01 00:00:00' AND f.attribute IN ('balance', 'status')
GROUP BY l.label_id
