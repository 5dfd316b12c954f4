-- Commission per role label with the mean bonus rate (DuckDB).
-- include: paid_facts
SELECT role,
       count(DISTINCT emp_id)::BIGINT AS headcount,
       round_even(coalesce(sum(payout::DECIMAL(30,8)), 0), 2)::DOUBLE AS total_payout,
       round_even(avg(bonus_pct) * 10, 0) / 10 + 0.0 AS avg_bonus_pct
FROM facts WHERE role IS NOT NULL
GROUP BY role
