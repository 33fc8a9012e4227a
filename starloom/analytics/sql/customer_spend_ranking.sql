SELECT
    *,
    row_number() OVER best_first AS place,
    (sum(customer_money) OVER best_first)::DECIMAL(25, 2) AS running_money,
    (sum(customer_money) OVER best_first)::DOUBLE / nullif(sum(customer_money) OVER (), 0)
        AS running_share
FROM (
    SELECT customer_id, coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS customer_money
    FROM ${joined_orders}
    GROUP BY ALL
)
WINDOW best_first AS (ORDER BY customer_money DESC, customer_id)
