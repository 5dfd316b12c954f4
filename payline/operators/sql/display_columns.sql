-- Export labels of the employee reconciliation (DuckDB).
-- include: paid_facts
-- include: recon_facts
SELECT emp_id, name, region, role,
       '$' || format('{:,.0f}', round(total_actual_payout) + 0.0) AS actual_label,
       '$' || format('{:,.0f}', round(total_expected_payout) + 0.0) AS expected_label,
       CASE WHEN total_variance >= 0 THEN '+' ELSE '' END || '$' || format('{:,.0f}', round(total_variance) + 0.0) AS variance_label,
       CASE WHEN abs(total_actual_payout) >= 1000000 THEN '$' || printf('%.1f', round(total_actual_payout / 1000000.0, 1)) || 'M'
            WHEN abs(total_actual_payout) >= 1000 THEN '$' || printf('%.1f', round(total_actual_payout / 1000.0, 1)) || 'K'
            ELSE '$' || format('{:,.0f}', round(total_actual_payout) + 0.0) END AS compact_label,
       CASE WHEN variance_pct IS NULL THEN '–'
            WHEN variance_pct >= 0 THEN '+' || printf('%.1f', variance_pct) || '%'
            ELSE printf('%.1f', variance_pct) || '%' END AS pct_label,
       status
FROM recon_by_emp
