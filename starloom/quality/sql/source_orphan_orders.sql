SELECT order_table, missing_in, order_id, order_created_date, craftsman_id, product_id, customer_id
FROM (
    SELECT 'src2_orders' AS order_table, 'src2_catalogue' AS missing_in, *
    FROM src2_orders ANTI JOIN src2_catalogue USING (product_id, craftsman_id)
    UNION ALL BY NAME
    SELECT 'src3_orders' AS order_table, 'src3_craftsmen' AS missing_in, *
    FROM src3_orders ANTI JOIN src3_craftsmen USING (craftsman_id)
    UNION ALL BY NAME
    SELECT 'src3_orders' AS order_table, 'src3_customers' AS missing_in, *
    FROM src3_orders ANTI JOIN src3_customers USING (customer_id)
    UNION ALL BY NAME
    SELECT 'ext_orders' AS order_table, 'ext_customers' AS missing_in, *
    FROM ext_orders ANTI JOIN ext_customers USING (customer_id)
)
