-- absence_days_by_company: continues the WITH clause of warehouse_load_rules.sql.
SELECT c.company_id, c.country AS Country, c.company_name AS Company_Name,
       CAST(SUM(a.absence_days) AS BIGINT) AS total_days,
       COUNT(DISTINCT a.employee_id) AS absent_employees
FROM absences_accepted a
JOIN employee_accepted e ON a.employee_id = e.employee_id
JOIN company_accepted c ON e.company_id = c.company_id
GROUP BY c.company_id, c.country, c.company_name
