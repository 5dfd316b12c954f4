-- include: sql_views_base
, g AS (
  SELECT emp_id, name, region, role, sum(actual_payout::DECIMAL(30,8)) AS a,
         sum(expected_payout::DECIMAL(30,8)) AS e, sum(variance::DECIMAL(30,8)) AS v
  FROM rec_view GROUP BY emp_id, name, region, role
)
SELECT emp_id, name, region, role, round(a, 2)::DOUBLE AS total_actual_payout,
       round(e, 2)::DOUBLE AS total_expected_payout, round(v, 2)::DOUBLE AS total_variance,
       sign(v::DOUBLE / nullif(e::DOUBLE, 0) * 100) * floor(abs(v::DOUBLE / nullif(e::DOUBLE, 0) * 100) * 10 + 0.5) / 10 + 0.0
         AS variance_pct
FROM g
