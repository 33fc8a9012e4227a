SELECT row_number() OVER (ORDER BY report_period NULLS LAST, customer_id) AS row_position, *
FROM ${customer_report}
