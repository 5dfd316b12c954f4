-- Sales rows with a missing or unknown month label (DuckDB).
SELECT sale_id, emp_id, month, sales FROM monthly_sales
WHERE month IS NULL OR month NOT IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')
