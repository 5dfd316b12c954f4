-- Validation totals of the three raw tables (DuckDB), after sales_in.
, totals AS (
  SELECT
    ((SELECT count(*) FILTER (WHERE emp_id IS NULL) + count(*) FILTER (WHERE name IS NULL)
           + count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE role IS NULL) FROM employees)
     + (SELECT count(*) FILTER (WHERE emp_id IS NULL) + count(*) FILTER (WHERE month IS NULL)
           + count(*) FILTER (WHERE sales IS NULL) FROM sales_in)
     + (SELECT count(*) FILTER (WHERE emp_id IS NULL) + count(*) FILTER (WHERE month IS NULL)
           + count(*) FILTER (WHERE target IS NULL) FROM targets_in))::BIGINT AS total_missing_values,
    (((SELECT count(*) FROM employees) - (SELECT count(*) FROM (SELECT DISTINCT emp_id, name, region, role FROM employees)))
     + ((SELECT count(*) FROM sales_in) - (SELECT count(*) FROM (SELECT DISTINCT emp_id, month, sales FROM sales_in)))
     + ((SELECT count(*) FROM targets_in) - (SELECT count(*) FROM (SELECT DISTINCT emp_id, month, target FROM targets_in))))::BIGINT
      AS total_duplicate_rows,
    ((SELECT count(*) FROM sales_in WHERE sales < 0 AND emp_id IS NOT NULL AND month IS NOT NULL)
     + (SELECT count(*) FROM employees WHERE region IS NULL OR region NOT IN ('North', 'South', 'East', 'West'))
     + (SELECT count(*) FROM employees WHERE role IS NULL OR role NOT IN ('SDR', 'AE', 'Manager'))
     + (SELECT count(*) FROM sales_in WHERE month IS NULL
          OR month NOT IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')))::BIGINT
      AS total_invalid_entries
)
