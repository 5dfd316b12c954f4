-- Raw sales strictly joined to targets and employees (DuckDB).
-- include: sales_in
SELECT s.sale_id, s.emp_id, s.month, s.sales, t.target, e.name, e.region, e.role
FROM monthly_sales s JOIN targets_in t ON s.emp_id = t.emp_id AND s.month = t.month
JOIN employees e ON s.emp_id = e.emp_id
