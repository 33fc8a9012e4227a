-- What the mart holds, apart from its ids.
SELECT *
FROM ${customer_report}
WHERE COLUMNS(* EXCLUDE (median_time_order_completed)) IS NOT NULL
