-- absences_by_year_month: continues the WITH clause of warehouse_load_rules.sql.
SELECT CAST(year(absence_date) AS INTEGER) AS absence_year, CAST(month(absence_date) AS INTEGER) AS absence_month,
       CAST(SUM(absence_days) AS BIGINT) AS total_absence, COUNT(*) AS lines
FROM absences_accepted
WHERE absence_date IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
