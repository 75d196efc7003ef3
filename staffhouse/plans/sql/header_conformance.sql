-- header_conformance: continues the WITH clause of warehouse_load_rules.sql.
, expected AS (
  SELECT * FROM (VALUES
    ('Company', ['Company_ID', 'Company_Name', 'Country'], ['Company_Name', 'Country']),
    ('Employee', ['Employee_ID', 'Name', 'Age', 'Sex', 'Marital_Status', 'Grade', 'Company_ID',
                  'Contract_Type', 'Hire_Date', 'salary'],
                 ['Name', 'Age', 'Sex', 'Marital_Status', 'Grade', 'Company_ID',
                  'Contract_Type', 'Hire_Date', 'salary']),
    ('Performance', ['Employee_ID', 'Performance_Score', 'Performance_Bonus'],
                    ['Employee_ID', 'Performance_Score', 'Performance_Bonus']),
    ('Absences', ['Employee_ID', 'Absence_Days', 'Absence_Date'], ['Employee_ID', 'Absence_Days'])
  ) AS t(target, allowed, required)
), checked AS (
  SELECT d.delivery_id, d.target,
         coalesce(list_sort(list_filter(list_distinct(x.required), lambda n: NOT list_contains(d.names, n))),
                  []) AS missing,
         CASE WHEN x.target IS NULL THEN list_sort(list_distinct(d.names))
              ELSE list_sort(list_filter(list_distinct(d.names), lambda n: NOT list_contains(x.allowed, n))) END AS extra,
         x.target IS NOT NULL AS known
  FROM dlv d LEFT JOIN expected x ON d.target = x.target
)
SELECT delivery_id, target, known AND len(missing) = 0 AND len(extra) = 0 AS accepted, missing, extra
FROM checked
