-- Headline commission figures (DuckDB).
-- include: paid_facts
SELECT round_even(coalesce(sum(payout::DECIMAL(30,8)), 0), 2)::DOUBLE AS grand_total_payout,
       round_even(coalesce(sum(sales::DECIMAL(30,8)), 0), 2)::DOUBLE AS grand_total_sales,
       round_even(avg(bonus_pct) * 10, 0) / 10 + 0.0 AS avg_bonus_pct,
       round_even((count(*) FILTER (WHERE hit_target))::DOUBLE / nullif(count(*), 0) * 100 * 10, 0) / 10 + 0.0 AS pct_above_target,
       (SELECT count(DISTINCT emp_id) FROM employees)::BIGINT AS total_employees,
       12::BIGINT AS months_analyzed
FROM facts
