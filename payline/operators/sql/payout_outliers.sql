-- payout_outliers (DuckDB).
-- include: paid_facts
-- include: anomaly_parts
SELECT * FROM outliers
