WITH parts AS (
    SELECT strftime(order_created_date, '%Y-%m') AS report_period, 1 AS facts FROM f_order
    UNION ALL BY NAME
    SELECT report_period, count_order AS orders, customer_money AS money FROM ${customer_report}
    UNION ALL BY NAME
    SELECT report_period, count_order, customer_money, platform_money FROM ${complete_report_rows}
),
totals AS (
    SELECT report_period, coalesce(sum(COLUMNS(* EXCLUDE (report_period))), 0)
    FROM parts
    GROUP BY report_period
)
SELECT
    report_period,
    facts::BIGINT AS fact_orders,
    (facts - orders)::BIGINT AS unjoined_orders,
    (orders - count_order)::BIGINT AS quarantined_orders,
    count_order::BIGINT AS mart_orders,
    (money - customer_money)::DECIMAL(25, 2) AS quarantined_money,
    customer_money::DECIMAL(25, 2) AS mart_money,
    platform_money::BIGINT AS mart_fee,
    (mart_fee - mart_money * 0.1)::DECIMAL(25, 3) AS fee_drift
FROM totals
