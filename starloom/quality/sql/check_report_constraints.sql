SELECT key.customer_id, key.report_period, column_name
FROM (
    SELECT
        {'customer_id': customer_id, 'report_period': report_period} AS key,
        COLUMNS(* EXCLUDE (median_time_order_completed)) IS NULL
    FROM ${customer_report}
) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (key))))
WHERE missing
