SELECT
    if(exist_customer_id IS NULL, 'new', 'existing') AS customers,
    report_period,
    count(*) AS changed_orders
FROM ${flag_existing}
GROUP BY ALL
