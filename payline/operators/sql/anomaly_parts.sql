-- Anomaly parts (DuckDB), after paid_facts: exact role z-scores, lagged
-- change, and the four anomaly lists.
, scored AS (
  SELECT emp_id, name, region, role, month, sales, target, actual_payout AS payout,
         round(actual_payout * 100)::HUGEINT AS cents,
         CASE month WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4
                    WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8
                    WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END AS mn
  FROM facts
), role_stats AS (
  SELECT role, count(*)::HUGEINT AS n, sum(cents) AS s1, sum(cents * cents) AS s2
  FROM scored WHERE role IS NOT NULL GROUP BY role
), zscored AS (
  SELECT s.*,
         CASE WHEN st.n * st.s2 - st.s1 * st.s1 > 0
              THEN round_even(((st.n * s.cents - st.s1)::DOUBLE / sqrt((st.n * st.s2 - st.s1 * st.s1)::DOUBLE)) * 1000, 0) / 1000 + 0.0
         END AS zscore
  FROM scored s LEFT JOIN role_stats st ON s.role = st.role
), lagged AS (
  SELECT *,
         CASE WHEN emp_id IS NOT NULL THEN lag(payout) OVER (
           PARTITION BY emp_id ORDER BY coalesce(mn, 13), month NULLS FIRST, payout NULLS FIRST, target NULLS FIRST,
                        name NULLS FIRST, region NULLS FIRST, role NULLS FIRST)
         END AS prev_payout
  FROM scored
), changed AS (
  SELECT *, round_even((payout - prev_payout) / nullif(prev_payout, 0) * 1000, 0) / 1000 + 0.0 AS mom_change
  FROM lagged
), outliers AS (
  SELECT emp_id, name, region, role, month, sales, target, payout,
         'PAYOUT_OUTLIER' AS anomaly_type,
         'Z-score = ' || printf('%.2f', zscore) || ' (threshold ±2.5)' AS anomaly_detail,
         'HIGH' AS severity
  FROM zscored WHERE abs(zscore) > 2.5
), spikes AS (
  SELECT emp_id, name, region, role, month, sales, target, payout,
         'MOM_SPIKE' AS anomaly_type,
         'Month-over-Month jump = +' || printf('%.1f', mom_change * 100) || '%% (threshold +150%%)' AS anomaly_detail,
         'MEDIUM' AS severity
  FROM changed WHERE mom_change > 1.5
), missing AS (
  SELECT m.emp_id, e.name, e.region, e.role, m.month, NULL::DOUBLE AS sales, NULL::DOUBLE AS target,
         0.0::DOUBLE AS payout, 'MISSING_VALUE' AS anomaly_type,
         'Sales value is NULL/missing' AS anomaly_detail, 'LOW' AS severity
  FROM monthly_sales m LEFT JOIN employees e ON m.emp_id = e.emp_id
  WHERE m.sales IS NULL OR isnan(m.sales)
), negative AS (
  SELECT m.emp_id, e.name, e.region, e.role, m.month, m.sales, NULL::DOUBLE AS target,
         0.0::DOUBLE AS payout, 'NEGATIVE_SALE' AS anomaly_type,
         'Invalid sales = $' || format('{:,.0f}', m.sales) AS anomaly_detail, 'HIGH' AS severity
  FROM monthly_sales m LEFT JOIN employees e ON m.emp_id = e.emp_id
  WHERE m.sales < 0 AND m.emp_id IS NOT NULL AND m.month IS NOT NULL
), anomalies AS (
  SELECT * FROM outliers UNION ALL SELECT * FROM spikes
  UNION ALL SELECT * FROM missing UNION ALL SELECT * FROM negative
)
