-- Monthly commission trend (DuckDB).
-- include: paid_facts
SELECT month,
       round_even(coalesce(sum(sales::DECIMAL(30,8)), 0), 2)::DOUBLE AS monthly_sales,
       round_even(coalesce(sum(payout::DECIMAL(30,8)), 0), 2)::DOUBLE AS monthly_payout,
       count(DISTINCT emp_id)::BIGINT AS employees_paid
FROM facts WHERE month IS NOT NULL
GROUP BY month
