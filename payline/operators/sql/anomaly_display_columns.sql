-- Export labels of the anomaly list (DuckDB).
-- include: paid_facts
-- include: anomaly_parts
SELECT coalesce(severity, '–') AS severity_label,
       coalesce(CASE anomaly_type WHEN 'PAYOUT_OUTLIER' THEN 'Payout Outlier' WHEN 'MOM_SPIKE' THEN 'MoM Spike'
                WHEN 'MISSING_VALUE' THEN 'Missing Value' WHEN 'NEGATIVE_SALE' THEN 'Negative Sale' END,
                anomaly_type, '–') AS type_label,
       coalesce(emp_id, '–') AS emp_id, coalesce(name, '–') AS name, coalesce(region, '–') AS region,
       coalesce(role, '–') AS role, coalesce(month, '–') AS month,
       CASE WHEN sales IS NULL THEN '—' ELSE '$' || format('{:,.0f}', round(sales) + 0.0) END AS sales_label,
       CASE WHEN payout IS NULL THEN '—' ELSE '$' || format('{:,.0f}', round(payout) + 0.0) END AS payout_label,
       coalesce(anomaly_detail, '') AS anomaly_detail
FROM anomalies
