-- length_check: continues the WITH clause of warehouse_load_rules.sql.
, found AS (
  SELECT 'Company' AS table_name, delivery_id, line_no, 'company_name' AS column_name, length(company_name) AS char_length FROM company WHERE length(company_name) > 100
  UNION ALL SELECT 'Company', delivery_id, line_no, 'country', length(country) FROM company WHERE length(country) > 100
  UNION ALL SELECT 'Employee', delivery_id, line_no, 'name', length(name) FROM employee WHERE length(name) > 100
  UNION ALL SELECT 'Employee', delivery_id, line_no, 'sex', length(sex) FROM employee WHERE length(sex) > 10
  UNION ALL SELECT 'Employee', delivery_id, line_no, 'marital_status', length(marital_status) FROM employee WHERE length(marital_status) > 10
  UNION ALL SELECT 'Employee', delivery_id, line_no, 'grade', length(grade) FROM employee WHERE length(grade) > 10
  UNION ALL SELECT 'Employee', delivery_id, line_no, 'contract_type', length(contract_type) FROM employee WHERE length(contract_type) > 50
)
SELECT DISTINCT table_name, delivery_id, line_no, column_name, CAST(char_length AS INTEGER) AS char_length FROM found
