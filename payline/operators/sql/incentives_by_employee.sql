-- Annual commission per employee (DuckDB): exact sums, annual tier.
-- include: paid_facts
-- include: emp_summary
SELECT * FROM by_emp
