-- Anomalies of severity HIGH (DuckDB).
-- include: paid_facts
-- include: anomaly_parts
SELECT * FROM anomalies WHERE severity = 'HIGH'
