-- Rows loaded, rows paid and payout per inbound file (DuckDB).
-- include: paid_facts
, paid_rows AS (
  SELECT s.source_file, f.payout
  FROM facts f JOIN sales_in s ON f.sale_id = s.sale_id
), loaded AS (
  SELECT source_file, count(*)::BIGINT AS rows_loaded FROM sales_in GROUP BY source_file
), paid AS (
  SELECT source_file, count(*)::BIGINT AS rows_paid, sum(payout::DECIMAL(30,8)) AS p FROM paid_rows GROUP BY source_file
)
SELECT l.source_file, l.rows_loaded, coalesce(p.rows_paid, 0)::BIGINT AS rows_paid,
       round_even(coalesce(p.p, 0), 2)::DOUBLE AS total_payout
FROM loaded l LEFT JOIN paid p ON l.source_file = p.source_file
