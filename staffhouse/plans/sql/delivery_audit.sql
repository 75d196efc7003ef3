-- delivery_audit: continues the WITH clause of warehouse_load_rules.sql.
, per AS (
  SELECT delivery_id, table_name, COUNT(*) AS n, COUNT(*) FILTER (WHERE reason IS NULL) AS ok
  FROM all_flagged GROUP BY ALL
)
SELECT d.delivery_id, d.batch_file, d.target, d.received_at,
       coalesce(p.n, 0) AS input_rows, coalesce(p.ok, 0) AS accepted_rows,
       coalesce(p.n, 0) - coalesce(p.ok, 0) AS rejected_rows
FROM deliveries d LEFT JOIN per p ON p.delivery_id = d.delivery_id AND p.table_name = d.target
