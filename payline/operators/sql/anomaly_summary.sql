-- Anomaly counts by type and severity (DuckDB).
-- include: paid_facts
-- include: anomaly_parts
SELECT count(*)::BIGINT AS total_anomalies,
       (count(*) FILTER (WHERE anomaly_type = 'PAYOUT_OUTLIER'))::BIGINT AS payout_outliers,
       (count(*) FILTER (WHERE anomaly_type = 'MOM_SPIKE'))::BIGINT AS mom_spikes,
       (count(*) FILTER (WHERE anomaly_type = 'MISSING_VALUE'))::BIGINT AS missing_values,
       (count(*) FILTER (WHERE anomaly_type = 'NEGATIVE_SALE'))::BIGINT AS negative_sales,
       (count(*) FILTER (WHERE severity = 'HIGH'))::BIGINT AS high,
       (count(*) FILTER (WHERE severity = 'MEDIUM'))::BIGINT AS medium,
       (count(*) FILTER (WHERE severity = 'LOW'))::BIGINT AS low,
       (count(*) FILTER (WHERE anomaly_type IN ('MISSING_VALUE', 'NEGATIVE_SALE')))::BIGINT AS data_quality_issues
FROM anomalies
