-- Keep-first, then drop missing and negative amounts (DuckDB).
-- include: paid_facts
SELECT sale_id, emp_id, month, sales, submitted_at, source_file FROM clean
