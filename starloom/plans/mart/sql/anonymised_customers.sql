WITH customers AS (
    SELECT
        *,
        ifnull(last_order < '2023-07-01', true) AS inactive,
        inactive AND (
            customer_name <> 'erased' OR customer_address <> 'erased'
            OR customer_birthday <> '1900-01-01' OR customer_email <> 'erased-' || customer_id
        ) AS changes
    FROM d_customer
    LEFT JOIN (SELECT customer_id, max(order_created_date) AS last_order FROM f_order GROUP BY ALL)
        USING (customer_id)
),
stamps AS (
    SELECT load_dttm FROM f_order UNION ALL SELECT load_dttm FROM d_craftsman
    UNION ALL SELECT load_dttm FROM d_product UNION ALL SELECT load_dttm FROM d_customer
),
reported AS (
    SELECT customer_id, count(*) AS months, sum(customer_money) AS money
    FROM ${complete_report_rows}
    GROUP BY customer_id
)
SELECT
    customer_id,
    if(inactive AND customer_name IS NOT NULL, 'erased', customer_name) AS customer_name,
    if(inactive AND customer_address IS NOT NULL, 'erased', customer_address) AS customer_address,
    if(inactive AND customer_birthday IS NOT NULL, DATE '1900-01-01', customer_birthday)
        AS customer_birthday,
    if(inactive AND customer_email IS NOT NULL, 'erased-' || customer_id, customer_email)
        AS customer_email,
    if(changes, (SELECT max(load_dttm) FROM stamps) + INTERVAL 1 SECOND, load_dttm) AS load_dttm,
    inactive,
    coalesce(months, 0) AS mart_rows,
    coalesce(money, 0)::DECIMAL(25, 2) AS mart_money,
    0::BIGINT AS stale_rows
FROM customers LEFT JOIN reported USING (customer_id)
