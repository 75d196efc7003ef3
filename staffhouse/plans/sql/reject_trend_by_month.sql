-- reject_trend_by_month: continues the WITH clause of warehouse_load_rules.sql.
SELECT f.table_name, f.reason, CAST(year(d.received_at) AS INTEGER) AS received_year,
       CAST(month(d.received_at) AS INTEGER) AS received_month, COUNT(*) AS rejected_rows
FROM all_flagged f LEFT JOIN deliveries d ON f.delivery_id = d.delivery_id
WHERE f.reason IS NOT NULL
GROUP BY ALL
