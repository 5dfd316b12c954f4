-- include: sql_views_base
SELECT region, count(DISTINCT emp_id)::BIGINT AS headcount,
       round(sum(sales::DECIMAL(30,8)), 2)::DOUBLE AS total_sales,
       round(sum(target::DECIMAL(30,8)), 2)::DOUBLE AS total_target,
       round(sum(payout::DECIMAL(30,8)), 2)::DOUBLE AS total_payout,
       sign(avg(bonus_pct)) * floor(abs(avg(bonus_pct)) * 10 + 0.5) / 10 + 0.0 AS avg_bonus_pct
FROM inc_view GROUP BY region
