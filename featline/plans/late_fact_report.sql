-- Late arrivals per attribute and ingestion day.
SELECT attribute, CAST(ingested_at AS DATE) AS ingest_day, count(*) AS n_rows,
    count(*) FILTER (WHERE fact_time IS NULL) AS n_null_time,
    count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(fact_time) > 86400000000) AS n_late,
    max((epoch_us(ingested_at) - epoch_us(fact_time)) / 86400000000.0) AS max_delay_days
FROM facts GROUP BY 1, 2
