-- Sales with the three present amounts of smallest keyed draw blanked (DuckDB).
WITH chosen AS (
  SELECT sale_id FROM monthly_sales WHERE sales IS NOT NULL AND NOT isnan(sales)
  ORDER BY ('0x' || substr(md5('42:' || sale_id::VARCHAR || ':missing'), 1, 8))::BIGINT / 4294967296, sale_id
  LIMIT 3
)
SELECT m.sale_id, m.emp_id, m.month,
       CASE WHEN c.sale_id IS NOT NULL THEN NULL ELSE m.sales END AS sales, m.submitted_at, m.source_file
FROM monthly_sales m LEFT JOIN chosen c ON m.sale_id = c.sale_id
