-- Export labels of the annual employee summary (DuckDB).
-- include: paid_facts
-- include: emp_summary
SELECT emp_id, name, region, role,
       '$' || format('{:,.0f}', round(total_sales) + 0.0) AS sales_label,
       '$' || format('{:,.0f}', round(total_target) + 0.0) AS target_label,
       '$' || format('{:,.0f}', round(total_payout) + 0.0) AS payout_label,
       CASE WHEN avg_bonus_pct = 10 THEN '10%' ELSE '5%' END AS bonus_label,
       months_above::VARCHAR || '/12' AS months_label
FROM by_emp
