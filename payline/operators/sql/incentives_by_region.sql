-- Commission per region label (DuckDB).
-- include: paid_facts
SELECT region,
       count(DISTINCT emp_id)::BIGINT AS headcount,
       round_even(coalesce(sum(sales::DECIMAL(30,8)), 0), 2)::DOUBLE AS total_sales,
       round_even(coalesce(sum(payout::DECIMAL(30,8)), 0), 2)::DOUBLE AS total_payout
FROM facts WHERE region IS NOT NULL
GROUP BY region
