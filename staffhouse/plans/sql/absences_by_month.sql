-- absences_by_month: continues the WITH clause of warehouse_load_rules.sql.
SELECT CAST(month(absence_date) AS INTEGER) AS mois, CAST(SUM(absence_days) AS BIGINT) AS total_absence
FROM absences_accepted
GROUP BY 1
ORDER BY total_absence DESC NULLS LAST, mois NULLS LAST
