-- redelivered_files: continues the WITH clause of warehouse_load_rules.sql.
, files AS (
  SELECT target, batch_file, COUNT(*) AS deliveries,
         arg_min(delivery_id, (received_at, delivery_id)) AS first_delivery_id
  FROM deliveries GROUP BY target, batch_file HAVING COUNT(*) >= 2
), extra AS (
  SELECT d.delivery_id, d.target, d.batch_file
  FROM deliveries d JOIN files f ON d.target = f.target AND d.batch_file = f.batch_file
  WHERE d.delivery_id <> f.first_delivery_id
), rows_per AS (
  SELECT 'Company' AS t, delivery_id FROM company
  UNION ALL SELECT 'Employee', delivery_id FROM employee
  UNION ALL SELECT 'Performance', delivery_id FROM performance
  UNION ALL SELECT 'Absences', delivery_id FROM absences
), counted AS (
  SELECT x.target, x.batch_file, COUNT(r.delivery_id) AS n
  FROM extra x LEFT JOIN rows_per r ON r.delivery_id = x.delivery_id AND r.t = x.target
  GROUP BY x.target, x.batch_file
)
SELECT f.target, f.batch_file, f.deliveries, f.first_delivery_id, CAST(coalesce(c.n, 0) AS BIGINT) AS repeated_rows
FROM files f LEFT JOIN counted c ON f.target = c.target AND f.batch_file = c.batch_file
