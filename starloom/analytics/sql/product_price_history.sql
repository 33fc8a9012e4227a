SELECT
    product_id, product_name, product_price,
    (row_number() OVER history)::INT AS version,
    lag(product_price) OVER history AS previous_price,
    first_ordered, last_ordered, count_order
FROM (
    SELECT
        min(product_id) AS product_id,
        product_name, product_description, product_price,
        min(order_created_date) AS first_ordered,
        max(order_created_date) AS last_ordered,
        count(*) AS count_order
    FROM ${priced_dated_orders}
    GROUP BY ALL
)
WINDOW history AS (
    PARTITION BY product_name, product_description ORDER BY first_ordered, product_price
)
