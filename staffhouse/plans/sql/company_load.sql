-- company_load: continues the WITH clause of warehouse_load_rules.sql.
SELECT company_id, company_name, country FROM company_accepted
