-- include: sql_views_base
, g AS (
  SELECT emp_id, name, region, role, round(sum(payout::DECIMAL(30,8)), 2)::DOUBLE AS total_payout
  FROM inc_view GROUP BY emp_id, name, region, role
)
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY total_payout DESC, emp_id NULLS FIRST, name NULLS FIRST,
                               region NULLS FIRST, role NULLS FIRST)::BIGINT AS position FROM g
) WHERE position <= 10
