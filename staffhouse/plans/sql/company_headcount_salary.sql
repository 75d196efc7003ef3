-- company_headcount_salary: continues the WITH clause of warehouse_load_rules.sql.
SELECT c.country AS Country, c.company_name AS Company_Name, COUNT(*) AS total_employes,
       CAST(SUM(e.salary) AS DOUBLE) / NULLIF(COUNT(e.salary), 0) AS salaire_moyen
FROM employee_accepted e JOIN company_accepted c ON e.company_id = c.company_id
GROUP BY c.country, c.company_name
ORDER BY total_employes DESC, salaire_moyen DESC NULLS LAST, Country NULLS LAST, Company_Name NULLS LAST
