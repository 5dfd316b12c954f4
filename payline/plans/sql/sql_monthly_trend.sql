-- include: sql_views_base
SELECT month, round(sum(payout::DECIMAL(30,8)), 2)::DOUBLE AS monthly_payout, count(*)::BIGINT AS employees_paid
FROM inc_view GROUP BY month
