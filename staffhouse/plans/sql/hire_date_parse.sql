-- hire_date_parse: continues the WITH clause of warehouse_load_rules.sql.
, lines AS (SELECT DISTINCT delivery_id, line_no, hire_date FROM employee),
parsed AS (
  SELECT delivery_id, line_no,
         CASE WHEN regexp_full_match(hire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(hire_date, '%d/%m/%Y %H:%M') END AS hire_instant
  FROM lines
)
SELECT delivery_id, line_no, hire_instant, CAST(hire_instant AS DATE) AS hire_day FROM parsed
