-- Validation summary with overall status (DuckDB).
-- include: sales_in
-- include: validation_counts
SELECT total_missing_values, total_duplicate_rows, total_invalid_entries,
       CASE WHEN total_missing_values + total_duplicate_rows + total_invalid_entries > 0
            THEN 'ISSUES FOUND' ELSE 'CLEAN' END AS overall_status
FROM totals
