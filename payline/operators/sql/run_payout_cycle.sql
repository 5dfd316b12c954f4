-- Headline figures of one payout cycle (DuckDB).
-- include: paid_facts
-- include: recon_facts
-- include: anomaly_parts
-- include: validation_counts
SELECT (SELECT count(DISTINCT emp_id) FROM employees)::BIGINT AS total_employees,
       (SELECT round_even(coalesce(sum(payout::DECIMAL(30,8)), 0), 2)::DOUBLE FROM facts) AS grand_total_payout,
       (SELECT round_even(avg(bonus_pct) * 10, 0) / 10 + 0.0 FROM facts) AS avg_bonus_pct,
       (SELECT round_even((count(*) FILTER (WHERE hit_target))::DOUBLE / nullif(count(*), 0) * 100 * 10, 0) / 10 + 0.0
        FROM facts) AS pct_above_target,
       totals.total_missing_values, totals.total_duplicate_rows, totals.total_invalid_entries,
       (SELECT round_even(coalesce(sum(total_variance::DECIMAL(30,8)), 0), 2)::DOUBLE FROM recon_by_emp) AS grand_variance,
       (SELECT count(*) FILTER (WHERE total_variance > 0) FROM recon_by_emp)::BIGINT AS overpaid_count,
       (SELECT count(*) FILTER (WHERE total_variance < 0) FROM recon_by_emp)::BIGINT AS underpaid_count,
       (SELECT count(*) FROM anomalies)::BIGINT AS total_anomalies,
       (SELECT count(*) FILTER (WHERE severity = 'HIGH') FROM anomalies)::BIGINT AS high_anomalies
FROM totals
