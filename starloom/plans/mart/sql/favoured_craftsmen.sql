WITH orders AS ${joined_orders},
favourites AS (
    SELECT
        r.report_period, o.craftsman_id, o.craftsman_name, r.customer_id, r.customer_money,
        count(*) AS orders,
        sum(o.product_price) AS money
    FROM ${complete_report_rows} r
    JOIN orders o USING (customer_id, report_period)
    WHERE o.craftsman_id::VARCHAR = r.top_craftsman_id
    GROUP BY ALL
)
SELECT
    report_period, craftsman_id, craftsman_name,
    count(*) AS count_customers,
    sum(customer_money)::DECIMAL(25, 2) AS customer_money,
    sum(orders)::BIGINT AS own_orders,
    sum(money)::DECIMAL(25, 2) AS own_money,
    1::BIGINT AS log_rows
FROM favourites
GROUP BY ALL
