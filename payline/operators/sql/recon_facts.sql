-- Reconciliation facts (DuckDB), after paid_facts: variance from rounded terms.
, recon AS (
  SELECT *, round_even((actual_payout - expected_payout) * 100, 0) / 100 + 0.0 AS variance FROM facts
), recon_emp AS (
  SELECT emp_id, name, region, role,
         round_even(coalesce(sum(actual_payout::DECIMAL(30,8)), 0), 2)::DOUBLE AS total_actual_payout,
         round_even(coalesce(sum(expected_payout::DECIMAL(30,8)), 0), 2)::DOUBLE AS total_expected_payout,
         round_even(coalesce(sum(variance::DECIMAL(30,8)), 0), 2)::DOUBLE AS total_variance
  FROM recon
  WHERE emp_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL AND role IS NOT NULL
  GROUP BY emp_id, name, region, role
), recon_by_emp AS (
  SELECT *,
         round_even(total_variance / nullif(total_expected_payout, 0) * 100 * 10, 0) / 10 + 0.0 AS variance_pct,
         CASE WHEN total_variance > 0 THEN 'OVERPAID' ELSE 'UNDERPAID' END AS status
  FROM recon_emp
)
