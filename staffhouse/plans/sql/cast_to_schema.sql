-- cast_to_schema: continues the WITH clause of warehouse_load_rules.sql.
, lines AS (SELECT DISTINCT delivery_id, line_no, age, salary FROM employee)
SELECT delivery_id, line_no,
       CASE WHEN regexp_full_match(age, '[+-]?[0-9]+(\.0+)?')
            THEN TRY_CAST(regexp_extract(age, '^[+-]?[0-9]+') AS INTEGER) END AS age,
       CASE WHEN regexp_full_match(salary, '[+-]?[0-9]+(\.0+)?')
            THEN TRY_CAST(regexp_extract(salary, '^[+-]?[0-9]+') AS INTEGER) END AS salary,
       list_filter([
         CASE WHEN age IS NOT NULL AND age <> '' AND age <> 'NaN'
               AND (CASE WHEN regexp_full_match(age, '[+-]?[0-9]+(\.0+)?')
                         THEN TRY_CAST(regexp_extract(age, '^[+-]?[0-9]+') AS INTEGER) END) IS NULL
              THEN 'age' END,
         CASE WHEN salary IS NOT NULL AND salary <> '' AND salary <> 'NaN'
               AND (CASE WHEN regexp_full_match(salary, '[+-]?[0-9]+(\.0+)?')
                         THEN TRY_CAST(regexp_extract(salary, '^[+-]?[0-9]+') AS INTEGER) END) IS NULL
              THEN 'salary' END], lambda x: x IS NOT NULL) AS bad_columns
FROM lines
