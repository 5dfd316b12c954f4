-- The ten largest annual payouts (DuckDB).
-- include: paid_facts
-- include: emp_summary
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY total_payout DESC, emp_id, name, region, role)::BIGINT AS position
  FROM by_emp) WHERE position <= 10
