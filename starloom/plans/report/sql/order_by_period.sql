SELECT * FROM ${customer_report} ORDER BY report_period NULLS LAST, customer_id
