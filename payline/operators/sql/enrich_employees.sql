-- Sale-target pairs with employee attributes, orphans kept (DuckDB).
-- include: paid_facts
SELECT sale_id, emp_id, month, sales, target, name, region, role FROM enriched
