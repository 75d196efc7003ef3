-- bonus_by_company: continues the WITH clause of warehouse_load_rules.sql.
SELECT c.company_id, c.country AS Country, c.company_name AS Company_Name, COUNT(*) AS reviews,
       CAST(CAST(SUM(p.bonus_scaled) AS VARCHAR) AS DOUBLE) / 4503599627370496.0 / NULLIF(COUNT(p.performance_bonus), 0) AS mean_bonus, MAX(p.performance_bonus) AS max_bonus
FROM performance_scaled p
JOIN employee_accepted e ON p.employee_id = e.employee_id
JOIN company_accepted c ON e.company_id = c.company_id
GROUP BY c.company_id, c.country, c.company_name
