-- employee_load: continues the WITH clause of warehouse_load_rules.sql.
SELECT employee_id, name, age, sex, marital_status, grade, company_id, contract_type, hire_date, salary
FROM employee_accepted
