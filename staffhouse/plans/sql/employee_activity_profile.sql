-- employee_activity_profile: continues the WITH clause of warehouse_load_rules.sql.
, r AS (
  SELECT employee_id, COUNT(*) AS reviews,
         CAST(CAST(SUM(bonus_scaled) AS VARCHAR) AS DOUBLE) / 4503599627370496.0 / NULLIF(COUNT(performance_bonus), 0) AS mean_bonus
  FROM performance_scaled GROUP BY employee_id
), a AS (
  SELECT employee_id, COUNT(*) AS absence_lines, SUM(absence_days) AS days
  FROM absences_accepted GROUP BY employee_id
)
SELECT e.employee_id, e.company_id, coalesce(r.reviews, 0) AS reviews, r.mean_bonus,
       coalesce(a.absence_lines, 0) AS absence_lines,
       CAST(coalesce(a.days, 0) AS BIGINT) AS total_absence_days
FROM employee_accepted e
LEFT JOIN r ON e.employee_id = r.employee_id
LEFT JOIN a ON e.employee_id = a.employee_id
