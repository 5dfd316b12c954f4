-- Months between the end of each row's sales month and its submission (DuckDB).
SELECT sale_id, emp_id, month, submitted_at, source_file,
       CASE WHEN mn IS NOT NULL AND submitted_at IS NOT NULL
            THEN ((month(submitted_at) - mn - 1) % 12 + 12) % 12 END::BIGINT AS months_late
FROM (SELECT *, CASE month WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4
                 WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8
                 WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END AS mn
      FROM monthly_sales)
