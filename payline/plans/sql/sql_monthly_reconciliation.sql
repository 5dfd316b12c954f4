-- include: sql_views_base
SELECT month, round(sum(actual_payout::DECIMAL(30,8)), 2)::DOUBLE AS total_actual,
       round(sum(expected_payout::DECIMAL(30,8)), 2)::DOUBLE AS total_expected,
       round(sum(variance::DECIMAL(30,8)), 2)::DOUBLE AS total_variance
FROM rec_view GROUP BY month
