-- Employee-months with more than one row in the payout ledger (DuckDB).
-- include: paid_facts
SELECT emp_id, month,
       (SELECT count(*) FROM monthly_targets t
        WHERE t.emp_id IS NOT DISTINCT FROM facts.emp_id AND t.month IS NOT DISTINCT FROM facts.month) AS n_targets,
       (SELECT count(*) FROM employees e WHERE e.emp_id = facts.emp_id) AS n_employee_rows,
       count(*) AS n_payments, sum(payout::DECIMAL(30, 2))::DOUBLE AS total_payout,
       (sum(payout::DECIMAL(30, 2)) - max(payout::DECIMAL(30, 2)))::DOUBLE AS excess_payout
FROM facts GROUP BY emp_id, month HAVING count(*) > 1
