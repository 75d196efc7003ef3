-- foreign_key_check: continues the WITH clause of warehouse_load_rules.sql.
SELECT 'Performance' AS table_name, delivery_id, line_no, employee_id FROM performance_flagged WHERE reason = 'orphan'
UNION ALL
SELECT 'Absences', delivery_id, line_no, employee_id FROM absences_flagged WHERE reason = 'orphan'
