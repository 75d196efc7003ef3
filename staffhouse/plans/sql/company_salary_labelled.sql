-- company_salary_labelled: continues the WITH clause of warehouse_load_rules.sql.
, headcount AS (
  SELECT c.country AS Country, c.company_name AS Company_Name, COUNT(*) AS total_employes,
         CAST(SUM(e.salary) AS DOUBLE) / NULLIF(COUNT(e.salary), 0) AS salaire_moyen
  FROM employee_accepted e JOIN company_accepted c ON e.company_id = c.company_id
  GROUP BY c.country, c.company_name
)
SELECT Country, Company_Name, total_employes,
       CAST(round_even(CAST(CAST(salaire_moyen AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS salaire_arrondi,
       coalesce(regexp_replace(CAST(CAST(round_even(CAST(CAST(salaire_moyen AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR),
                               '(\.[0-9])0$', '\1'), 'Non disponible') AS salaire_texte
FROM headcount
ORDER BY total_employes DESC, salaire_moyen DESC NULLS LAST, Country NULLS LAST, Company_Name NULLS LAST
