-- Load rules of the warehouse, stated in DuckDB SQL over the landing tables.
-- Each query file continues this WITH clause.  The flagged CTEs hold every
-- landing line with its first failing reason (NULL when accepted).
WITH
dlv AS (
  SELECT delivery_id, batch_file, target, received_at, string_split(header, ';') AS names
  FROM deliveries
),
company_dlv AS (
  SELECT delivery_id, batch_file, received_at,
         list_has_all(['Company_ID', 'Company_Name', 'Country'], names)
           AND list_has_all(names, ['Company_Name', 'Country']) AS header_ok,
         list_contains(names, 'Company_ID') AS has_key
  FROM dlv
),
employee_dlv AS (
  SELECT delivery_id, batch_file, received_at,
         list_has_all(['Employee_ID', 'Name', 'Age', 'Sex', 'Marital_Status', 'Grade',
                       'Company_ID', 'Contract_Type', 'Hire_Date', 'salary'], names)
           AND list_has_all(names, ['Name', 'Age', 'Sex', 'Marital_Status', 'Grade',
                                    'Company_ID', 'Contract_Type', 'Hire_Date', 'salary']) AS header_ok,
         list_contains(names, 'Employee_ID') AS has_key
  FROM dlv
),
performance_dlv AS (
  SELECT delivery_id, batch_file, received_at,
         list_has_all(['Employee_ID', 'Performance_Score', 'Performance_Bonus'], names)
           AND list_has_all(names, ['Employee_ID', 'Performance_Score', 'Performance_Bonus']) AS header_ok
  FROM dlv
),
absences_dlv AS (
  SELECT delivery_id, batch_file, received_at,
         list_has_all(['Employee_ID', 'Absence_Days', 'Absence_Date'], names)
           AND list_has_all(names, ['Employee_ID', 'Absence_Days']) AS header_ok,
         list_contains(names, 'Absence_Date') AS has_date
  FROM dlv
),
-- Company ------------------------------------------------------------------
company_rows AS (
  SELECT c.company_id, c.company_name, c.country, c.delivery_id, c.line_no,
         d.batch_file, d.received_at,
         coalesce(d.header_ok, false) AS header_ok, coalesce(d.has_key, false) AS has_key,
         row_number() OVER () AS rid
  FROM company c LEFT JOIN company_dlv d ON c.delivery_id = d.delivery_id
),
company_checked AS (
  SELECT *,
         CASE WHEN NOT header_ok THEN 'header'
              WHEN coalesce(length(company_name) > 100, false)
                OR coalesce(length(country) > 100, false) THEN 'length' END AS early
  FROM company_rows
),
company_ranked AS (
  SELECT rid, company_id, delivery_id, line_no,
         row_number() OVER (PARTITION BY company_id
                            ORDER BY received_at, delivery_id, line_no, rid) AS rn
  FROM company_checked
  WHERE early IS NULL AND has_key AND company_id IS NOT NULL
),
company_keyed AS (
  SELECT c.*,
         CASE WHEN c.early IS NOT NULL THEN c.early
              WHEN c.has_key AND c.company_id IS NULL THEN 'key'
              WHEN c.has_key AND r.rn > 1 THEN 'key' END AS reason,
         CASE WHEN r.rn > 1 THEN k.delivery_id END AS kept_delivery_id,
         CASE WHEN r.rn > 1 THEN k.line_no END AS kept_line_no
  FROM company_checked c
  LEFT JOIN company_ranked r ON c.rid = r.rid
  LEFT JOIN company_ranked k ON k.company_id = c.company_id AND k.rn = 1
),
company_flagged AS (
  SELECT * REPLACE (
           CASE WHEN reason IS NULL AND NOT has_key
                THEN (SELECT coalesce(max(company_id), 0) FROM company)
                     + row_number() OVER (PARTITION BY (reason IS NULL AND NOT has_key)
                                          ORDER BY received_at, delivery_id, line_no, rid)
                ELSE company_id END AS company_id)
  FROM company_keyed
),
company_accepted AS (
  SELECT company_id, company_name, country, delivery_id, line_no
  FROM company_flagged WHERE reason IS NULL
),
-- Employee -----------------------------------------------------------------
employee_rows AS (
  SELECT e.*, d.batch_file, d.received_at,
         coalesce(d.header_ok, false) AS header_ok, coalesce(d.has_key, false) AS has_key,
         row_number() OVER () AS rid,
         CASE WHEN regexp_full_match(e.age, '[+-]?[0-9]+(\.0+)?')
              THEN TRY_CAST(regexp_extract(e.age, '^[+-]?[0-9]+') AS INTEGER) END AS age_int,
         CASE WHEN regexp_full_match(e.salary, '[+-]?[0-9]+(\.0+)?')
              THEN TRY_CAST(regexp_extract(e.salary, '^[+-]?[0-9]+') AS INTEGER) END AS salary_int,
         CASE WHEN regexp_full_match(e.hire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(e.hire_date, '%d/%m/%Y %H:%M') END AS hire_instant
  FROM employee e LEFT JOIN employee_dlv d ON e.delivery_id = d.delivery_id
),
employee_checked AS (
  SELECT *,
         CASE WHEN NOT header_ok THEN 'header'
              WHEN (age IS NOT NULL AND age <> '' AND age <> 'NaN' AND age_int IS NULL)
                OR (salary IS NOT NULL AND salary <> '' AND salary <> 'NaN' AND salary_int IS NULL)
                THEN 'type'
              WHEN coalesce(length(name) > 100, false)
                OR coalesce(length(sex) > 10, false)
                OR coalesce(length(marital_status) > 10, false)
                OR coalesce(length(grade) > 10, false)
                OR coalesce(length(contract_type) > 50, false) THEN 'length' END AS early
  FROM employee_rows
),
employee_ranked AS (
  SELECT rid, employee_id, delivery_id, line_no,
         row_number() OVER (PARTITION BY employee_id
                            ORDER BY received_at, delivery_id, line_no, rid) AS rn
  FROM employee_checked
  WHERE early IS NULL AND has_key AND employee_id IS NOT NULL
),
employee_keyed AS (
  SELECT c.*,
         CASE WHEN c.early IS NOT NULL THEN c.early
              WHEN c.has_key AND c.employee_id IS NULL THEN 'key'
              WHEN c.has_key AND r.rn > 1 THEN 'key' END AS reason,
         CASE WHEN r.rn > 1 THEN k.delivery_id END AS kept_delivery_id,
         CASE WHEN r.rn > 1 THEN k.line_no END AS kept_line_no
  FROM employee_checked c
  LEFT JOIN employee_ranked r ON c.rid = r.rid
  LEFT JOIN employee_ranked k ON k.employee_id = c.employee_id AND k.rn = 1
),
employee_flagged AS (
  SELECT * REPLACE (
           CASE WHEN reason IS NULL AND NOT has_key
                THEN (SELECT coalesce(max(employee_id), 0) FROM employee)
                     + row_number() OVER (PARTITION BY (reason IS NULL AND NOT has_key)
                                          ORDER BY received_at, delivery_id, line_no, rid)
                ELSE employee_id END AS employee_id)
  FROM employee_keyed
),
employee_accepted AS (
  SELECT employee_id, name, age_int AS age, sex, marital_status, grade, company_id,
         contract_type, CAST(hire_instant AS DATE) AS hire_date, salary_int AS salary,
         hire_instant, delivery_id, line_no, received_at
  FROM employee_flagged WHERE reason IS NULL
),
-- Performance and absences ---------------------------------------------------
performance_flagged AS (
  SELECT p.employee_id,
         CASE WHEN isnan(p.performance_score) THEN NULL ELSE p.performance_score END AS performance_score,
         CASE WHEN isnan(p.performance_bonus) THEN NULL ELSE p.performance_bonus END AS performance_bonus,
         p.delivery_id, p.line_no, d.batch_file,
         CASE WHEN NOT coalesce(d.header_ok, false) THEN 'header'
              WHEN p.employee_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM employee_accepted a WHERE a.employee_id = p.employee_id)
                THEN 'orphan' END AS reason
  FROM performance p LEFT JOIN performance_dlv d ON p.delivery_id = d.delivery_id
),
performance_accepted AS (
  SELECT employee_id, performance_score, performance_bonus, delivery_id, line_no
  FROM performance_flagged WHERE reason IS NULL
),
absences_flagged AS (
  SELECT a.employee_id, a.absence_days,
         CASE WHEN coalesce(d.has_date, false)
                AND regexp_full_match(a.absence_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(a.absence_date AS DATE) END AS absence_date,
         a.delivery_id, a.line_no, d.batch_file,
         CASE WHEN NOT coalesce(d.header_ok, false) THEN 'header'
              WHEN a.employee_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM employee_accepted e WHERE e.employee_id = a.employee_id)
                THEN 'orphan' END AS reason
  FROM absences a LEFT JOIN absences_dlv d ON a.delivery_id = d.delivery_id
),
absences_accepted AS (
  SELECT employee_id, absence_days, absence_date, delivery_id, line_no
  FROM absences_flagged WHERE reason IS NULL
),
all_flagged AS (
  SELECT 'Company' AS table_name, delivery_id, batch_file, line_no, reason FROM company_flagged
  UNION ALL
  SELECT 'Employee', delivery_id, batch_file, line_no, reason FROM employee_flagged
  UNION ALL
  SELECT 'Performance', delivery_id, batch_file, line_no, reason FROM performance_flagged
  UNION ALL
  SELECT 'Absences', delivery_id, batch_file, line_no, reason FROM absences_flagged
),
-- Exact mean of doubles: each value as the integer x * 2^52, summed exactly.
performance_scaled AS (
  SELECT *,
         CAST(CAST(floor(performance_bonus) AS BIGINT) AS DECIMAL(38,0)) * 4503599627370496
           + CAST(CAST((performance_bonus - floor(performance_bonus)) * 4503599627370496.0 AS BIGINT)
                  AS DECIMAL(38,0)) AS bonus_scaled
  FROM performance_accepted
)
