-- Cleaned sales that no target matches, with employee attributes (DuckDB).
-- include: paid_facts
, unmatched AS (
  SELECT c.sale_id, c.emp_id, c.month, c.sales FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM targets_in t
                    WHERE t.emp_id IS NOT DISTINCT FROM c.emp_id AND t.month IS NOT DISTINCT FROM c.month)
)
SELECT u.sale_id, u.emp_id, u.month, u.sales, e.name, e.region, e.role
FROM unmatched u LEFT JOIN employees e ON u.emp_id IS NOT DISTINCT FROM e.emp_id
