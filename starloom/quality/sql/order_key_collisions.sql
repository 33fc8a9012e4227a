SELECT *
FROM (
    SELECT
        craftsman_name, craftsman_email, product_name, product_description, product_price,
        customer_name, customer_email, order_created_date,
        count(*) AS records,
        count(DISTINCT order_id) AS source_order_ids,
        count(DISTINCT (order_completion_date, order_status)) AS states
    FROM ${staged_records}
    GROUP BY ALL
    HAVING count(*) > 1
)
WHERE COLUMNS(*) IS NOT NULL
