-- hires_by_company_month: continues the WITH clause of warehouse_load_rules.sql.
SELECT company_id, CAST(year(hire_date) AS INTEGER) AS hire_year,
       CAST(month(hire_date) AS INTEGER) AS hire_month, COUNT(*) AS hires
FROM employee_accepted
WHERE company_id IS NOT NULL AND hire_date IS NOT NULL
GROUP BY ALL
