SELECT
    report_period, product_type,
    row_number() OVER (
        PARTITION BY report_period, product_type ORDER BY gross_money DESC, craftsman_id
    )::INT AS place,
    craftsman_id, craftsman_name, gross_money, count_order
FROM (
    SELECT
        report_period, product_type, craftsman_id, craftsman_name,
        sum(product_price)::DECIMAL(25, 2) AS gross_money,
        count(*) AS count_order
    FROM ${joined_orders}
    WHERE report_period IS NOT NULL AND product_type IS NOT NULL AND product_price IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
