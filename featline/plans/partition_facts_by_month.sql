-- Every fact row with the first day of its month.
SELECT *, CAST(date_trunc('month', fact_time) AS DATE) AS fact_month FROM facts
