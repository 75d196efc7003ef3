-- absence_totals_by_employee: continues the WITH clause of warehouse_load_rules.sql.
SELECT employee_id, COUNT(*) AS absence_lines, CAST(SUM(absence_days) AS BIGINT) AS total_days,
       MIN(absence_date) AS first_date, MAX(absence_date) AS last_date
FROM absences_accepted
WHERE employee_id IS NOT NULL
GROUP BY employee_id
