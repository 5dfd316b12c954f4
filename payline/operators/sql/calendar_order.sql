-- Month rows in calendar order, other labels after December (DuckDB).
-- include: paid_facts
SELECT month,
       row_number() OVER (ORDER BY coalesce(CASE month WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3
         WHEN 'Apr' THEN 4 WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8
         WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END, 13), month)::BIGINT AS position
FROM (SELECT DISTINCT month FROM facts WHERE month IS NOT NULL)
