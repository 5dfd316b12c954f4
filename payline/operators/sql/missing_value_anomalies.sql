-- missing_value_anomalies (DuckDB).
-- include: paid_facts
-- include: anomaly_parts
SELECT * FROM missing
