SELECT *
FROM ${complete_report_rows}
SEMI JOIN ${changed_since} USING (customer_id, report_period)
ANTI JOIN ${stored_report_keys} USING (customer_id, report_period)
