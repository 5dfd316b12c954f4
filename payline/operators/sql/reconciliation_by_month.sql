-- Monthly reconciliation totals (DuckDB).
-- include: paid_facts
-- include: recon_facts
SELECT month,
       round_even(coalesce(sum(actual_payout::DECIMAL(30,8)), 0), 2)::DOUBLE AS total_actual,
       round_even(coalesce(sum(expected_payout::DECIMAL(30,8)), 0), 2)::DOUBLE AS total_expected,
       round_even(coalesce(sum(variance::DECIMAL(30,8)), 0), 2)::DOUBLE AS total_variance
FROM recon WHERE month IS NOT NULL
GROUP BY month
