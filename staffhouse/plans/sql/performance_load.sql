-- performance_load: continues the WITH clause of warehouse_load_rules.sql.
SELECT employee_id, performance_score, performance_bonus FROM performance_accepted
