-- bonus_listing_named: continues the WITH clause of warehouse_load_rules.sql.
SELECT e.name AS "Employee Name", e.sex AS Sex, e.age AS Age, e.grade AS Grade,
       p.performance_bonus AS "Performance Bonus"
FROM performance_accepted p JOIN employee_accepted e ON p.employee_id = e.employee_id
ORDER BY "Performance Bonus" DESC NULLS LAST, e.employee_id
