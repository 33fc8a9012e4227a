SELECT
    source,
    customer_id,
    strftime(order_created_date, '%Y-%m') AS report_period,
    count(*) AS count_rows,
    count(order_id) AS count_order,
    count(DISTINCT order_id) AS count_order_distinct
FROM (
    SELECT 'src1' AS source, * FROM src1_orders_wide
    UNION ALL BY NAME SELECT 'src2' AS source, * FROM src2_orders
    UNION ALL BY NAME SELECT 'src3' AS source, * FROM src3_orders
    UNION ALL BY NAME SELECT 'ext' AS source, * FROM ext_orders
)
GROUP BY ALL
