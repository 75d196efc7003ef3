-- warehouse_load: continues the WITH clause of warehouse_load_rules.sql.
SELECT table_name, COUNT(*) AS input_rows, COUNT(*) FILTER (WHERE reason IS NULL) AS accepted_rows,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows
FROM all_flagged GROUP BY table_name
