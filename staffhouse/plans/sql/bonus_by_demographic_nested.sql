-- bonus_by_demographic_nested: continues the WITH clause of warehouse_load_rules.sql.
SELECT {'Sex': e.sex, 'Age': e.age, 'Grade': e.grade} AS _id, CAST(CAST(SUM(p.bonus_scaled) AS VARCHAR) AS DOUBLE) / 4503599627370496.0 / NULLIF(COUNT(p.performance_bonus), 0) AS bonus_moyennes
FROM performance_scaled p JOIN employee_accepted e ON p.employee_id = e.employee_id
GROUP BY e.sex, e.age, e.grade
