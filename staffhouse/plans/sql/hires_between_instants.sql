-- hires_between_instants: continues the WITH clause of warehouse_load_rules.sql.
SELECT COUNT(*) AS total_employes
FROM employee_accepted e JOIN company_accepted c ON e.company_id = c.company_id
WHERE c.company_name = (SELECT company_name FROM company_accepted WHERE company_id = 10)
  AND e.hire_instant BETWEEN TIMESTAMP '2005-01-01 00:00:00' AND TIMESTAMP '2005-05-31 00:00:00'
