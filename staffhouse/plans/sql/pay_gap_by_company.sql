, -- pay_gap_by_company: continues the WITH clause of warehouse_load_rules.sql.
paid AS (
  SELECT company_id, salary, lower(trim(sex)) IN ('female', 'f') AS woman
  FROM employee_accepted
  WHERE salary IS NOT NULL AND lower(trim(sex)) IN ('female', 'f', 'male', 'm')
),
medians AS (
  SELECT company_id, count(*) FILTER (WHERE woman) AS women, count(*) FILTER (WHERE NOT woman) AS men,
         CAST(quantile_cont(salary, 0.5) FILTER (WHERE woman) AS DOUBLE) AS median_women,
         CAST(quantile_cont(salary, 0.5) FILTER (WHERE NOT woman) AS DOUBLE) AS median_men
  FROM paid GROUP BY company_id
)
SELECT company_id, company_name, women, men, median_women, median_men,
       CASE WHEN median_men <> 0 THEN 100 * (median_men - median_women) / median_men END AS gap_percent
FROM medians JOIN company_accepted USING (company_id)
