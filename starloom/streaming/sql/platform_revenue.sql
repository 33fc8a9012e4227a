SELECT
    strftime(order_created_date, '%Y-%m') AS report_period,
    count(*) AS count_order,
    sum(product_price)::DECIMAL(25, 2) AS gross_money,
    round(gross_money * 0.1)::BIGINT AS platform_money,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(*) FILTER (order_status <> 'done') AS count_order_not_done
FROM f_order
JOIN d_product USING (product_id)
GROUP BY report_period
