WITH natural_keys (table_name, row_id, parts) AS (
    SELECT 'd_craftsman', craftsman_id, [craftsman_name, craftsman_email] FROM d_craftsman
    UNION ALL
    SELECT 'd_customer', customer_id, [customer_name, customer_email] FROM d_customer
    UNION ALL
    SELECT 'd_product', product_id, [product_name, product_description, product_price::VARCHAR]
    FROM d_product
    UNION ALL
    SELECT
        'f_order',
        order_id,
        [concat_ws(' ', product_id, craftsman_id, customer_id), order_created_date::VARCHAR]
    FROM f_order
),
findings AS (
    SELECT
        table_name,
        row_id,
        CASE
            WHEN list_count(parts) < len(parts) THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY table_name, parts) > 1 THEN 'repeated_key'
        END AS rule
    FROM natural_keys
    UNION ALL
    SELECT 'f_order', order_id, unnest([
        if(craftsman_id IN (SELECT craftsman_id FROM d_craftsman), NULL, 'missing_craftsman'),
        if(product_id IN (SELECT product_id FROM d_product), NULL, 'missing_product'),
        if(customer_id IN (SELECT customer_id FROM d_customer), NULL, 'missing_customer'),
        if(order_status IN ('created', 'in progress', 'delivery', 'done'), NULL, 'unknown_status'),
        if(order_completion_date < order_created_date, 'negative_duration', NULL)
    ])
    FROM f_order
)
SELECT * FROM findings WHERE rule IS NOT NULL
