-- Cleaned sales paired with their targets (DuckDB).
-- include: paid_facts
SELECT sale_id, emp_id, month, sales, target FROM paired
