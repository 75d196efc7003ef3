-- surrogate_keys: continues the WITH clause of warehouse_load_rules.sql.
SELECT 'Company' AS table_name, delivery_id, line_no, company_id AS new_key
FROM company_flagged WHERE reason IS NULL AND NOT has_key
UNION ALL
SELECT 'Employee', delivery_id, line_no, employee_id
FROM employee_flagged WHERE reason IS NULL AND NOT has_key
