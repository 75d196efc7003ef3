-- employee_document_export: continues the WITH clause of warehouse_load_rules.sql.
SELECT employee_id, name, age, sex, marital_status, grade, company_id, contract_type,
       CASE WHEN regexp_full_match(hire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
            THEN try_strptime(hire_date, '%d/%m/%Y %H:%M') END AS hire_date,
       salary, delivery_id, line_no
FROM employee
