-- Employees whose id, name, region or role contains 'ren', any case (DuckDB).
-- include: paid_facts
-- include: emp_summary
SELECT * FROM by_emp
WHERE contains(lower(emp_id), 'ren') OR contains(lower(name), 'ren')
   OR contains(lower(region), 'ren') OR contains(lower(role), 'ren')
