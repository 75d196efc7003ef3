, -- absence_periods: continues the WITH clause of warehouse_load_rules.sql.
spans AS (
  SELECT employee_id, absence_date AS first_day, CAST(absence_date + (absence_days - 1) AS DATE) AS last_day
  FROM absences_accepted
  WHERE employee_id IS NOT NULL AND absence_date IS NOT NULL AND absence_days >= 1
),
marked AS (
  SELECT *, max(last_day) OVER (PARTITION BY employee_id ORDER BY first_day, last_day
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM spans
),
numbered AS (
  SELECT *, sum(CASE WHEN reached IS NULL OR first_day > reached + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY employee_id ORDER BY first_day, last_day) AS period
  FROM marked
)
SELECT employee_id, min(first_day) AS first_day, max(last_day) AS last_day,
       CAST(max(last_day) - min(first_day) + 1 AS BIGINT) AS days, count(*) AS absence_lines
FROM numbered GROUP BY employee_id, period
