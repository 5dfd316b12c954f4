-- negative_sale_anomalies (DuckDB).
-- include: paid_facts
-- include: anomaly_parts
SELECT * FROM negative
