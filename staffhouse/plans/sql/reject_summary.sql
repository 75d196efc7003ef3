-- reject_summary: continues the WITH clause of warehouse_load_rules.sql.
SELECT table_name, reason, COUNT(*) AS rejected_rows, COUNT(DISTINCT delivery_id) AS deliveries
FROM all_flagged WHERE reason IS NOT NULL
GROUP BY table_name, reason
