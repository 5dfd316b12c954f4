-- Grand totals of the employee reconciliation (DuckDB).
-- include: paid_facts
-- include: recon_facts
SELECT round_even(coalesce(sum(total_actual_payout::DECIMAL(30,8)), 0), 2)::DOUBLE AS grand_actual_payout,
       round_even(coalesce(sum(total_expected_payout::DECIMAL(30,8)), 0), 2)::DOUBLE AS grand_expected_payout,
       round_even(coalesce(sum(total_variance::DECIMAL(30,8)), 0), 2)::DOUBLE AS grand_variance,
       (count(*) FILTER (WHERE total_variance > 0))::BIGINT AS overpaid_count,
       (count(*) FILTER (WHERE total_variance < 0))::BIGINT AS underpaid_count,
       (count(*) FILTER (WHERE total_variance = 0))::BIGINT AS exact_count
FROM recon_by_emp
