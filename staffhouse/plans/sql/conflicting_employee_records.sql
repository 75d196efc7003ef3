-- conflicting_employee_records: continues the WITH clause of warehouse_load_rules.sql.
, lines AS (
  SELECT e.* FROM employee e JOIN employee_dlv d ON e.delivery_id = d.delivery_id
  WHERE d.header_ok AND e.employee_id IS NOT NULL
), versions AS (
  SELECT employee_id, name, age, sex, marital_status, grade, company_id, contract_type, hire_date, salary,
         COUNT(*) AS n
  FROM lines GROUP BY ALL
), per_id AS (
  SELECT employee_id, COUNT(*) AS versions, CAST(SUM(n) AS BIGINT) AS lines,
         list_filter([
           CASE WHEN COUNT(DISTINCT age) + MAX(CASE WHEN age IS NULL THEN 1 ELSE 0 END) > 1 THEN 'age' END,
           CASE WHEN COUNT(DISTINCT company_id) + MAX(CASE WHEN company_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'company_id' END,
           CASE WHEN COUNT(DISTINCT contract_type) + MAX(CASE WHEN contract_type IS NULL THEN 1 ELSE 0 END) > 1 THEN 'contract_type' END,
           CASE WHEN COUNT(DISTINCT grade) + MAX(CASE WHEN grade IS NULL THEN 1 ELSE 0 END) > 1 THEN 'grade' END,
           CASE WHEN COUNT(DISTINCT hire_date) + MAX(CASE WHEN hire_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'hire_date' END,
           CASE WHEN COUNT(DISTINCT marital_status) + MAX(CASE WHEN marital_status IS NULL THEN 1 ELSE 0 END) > 1 THEN 'marital_status' END,
           CASE WHEN COUNT(DISTINCT name) + MAX(CASE WHEN name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'name' END,
           CASE WHEN COUNT(DISTINCT salary) + MAX(CASE WHEN salary IS NULL THEN 1 ELSE 0 END) > 1 THEN 'salary' END,
           CASE WHEN COUNT(DISTINCT sex) + MAX(CASE WHEN sex IS NULL THEN 1 ELSE 0 END) > 1 THEN 'sex' END
         ], lambda x: x IS NOT NULL) AS differing_columns
  FROM versions GROUP BY employee_id
)
SELECT employee_id, versions, lines, differing_columns FROM per_id WHERE versions >= 2
