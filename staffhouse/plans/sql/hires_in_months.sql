-- hires_in_months: continues the WITH clause of warehouse_load_rules.sql.
SELECT COUNT(*) AS total_employes
FROM employee_accepted e JOIN company_accepted c ON e.company_id = c.company_id
WHERE c.company_name = (SELECT company_name FROM company_accepted WHERE company_id = 10)
  AND year(e.hire_date) = 2005 AND month(e.hire_date) BETWEEN 1 AND 5
