-- employee_reviews_nested: continues the WITH clause of warehouse_load_rules.sql.
SELECT e.employee_id AS Employee_ID, e.name AS Name,
       coalesce(list({'Performance_Score': p.performance_score, 'Performance_Bonus': p.performance_bonus})
                FILTER (WHERE p.employee_id IS NOT NULL), []) AS reviews
FROM employee_accepted e LEFT JOIN performance_accepted p ON p.employee_id = e.employee_id
GROUP BY e.employee_id, e.name
