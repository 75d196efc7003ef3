-- absences_document_readback: continues the WITH clause of warehouse_load_rules.sql.
SELECT employee_id, absence_days, absence_date FROM absences_accepted
