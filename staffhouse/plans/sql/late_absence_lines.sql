-- late_absence_lines: continues the WITH clause of warehouse_load_rules.sql.
, dated AS (
  SELECT d.received_at, date_diff('day', a.absence_date, CAST(d.received_at AS DATE)) AS lag
  FROM absences_accepted a JOIN deliveries d ON a.delivery_id = d.delivery_id
  WHERE a.absence_date IS NOT NULL
)
SELECT CAST(year(received_at) AS INTEGER) AS received_year,
       CAST(month(received_at) AS INTEGER) AS received_month,
       COUNT(*) AS dated_lines, COUNT(*) FILTER (WHERE lag > 30) AS late_lines,
       CAST(MAX(lag) AS INTEGER) AS max_lag
FROM dated GROUP BY 1, 2
