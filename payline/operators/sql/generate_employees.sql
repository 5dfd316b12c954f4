-- include: synthetic_employees
SELECT emp_id, name, region, role FROM gen_emp
