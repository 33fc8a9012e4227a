SELECT
    ['period_type', 'period', 'type', 'total'][grouping(report_period, product_type) + 1] AS level,
    report_period,
    product_type,
    count(*) AS count_order,
    count(DISTINCT customer_id) AS count_customers,
    sum(product_price)::DECIMAL(25, 2) AS gross_money,
    round(gross_money * 0.1)::BIGINT AS platform_money
FROM ${joined_orders}
GROUP BY CUBE (report_period, product_type)
