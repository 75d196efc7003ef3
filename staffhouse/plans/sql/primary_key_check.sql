-- primary_key_check: continues the WITH clause of warehouse_load_rules.sql.
SELECT 'Company' AS table_name, delivery_id, line_no, company_id AS key_value, kept_delivery_id, kept_line_no
FROM company_flagged WHERE kept_delivery_id IS NOT NULL
UNION ALL
SELECT 'Employee', delivery_id, line_no, employee_id, kept_delivery_id, kept_line_no
FROM employee_flagged WHERE kept_delivery_id IS NOT NULL
