SELECT
    strftime(order_created_date, '%Y-%m') AS report_period,
    product_type,
    count(*) AS count_completed,
    quantile_cont(diff_order_date, 0.5) AS p50,
    quantile_cont(diff_order_date, 0.9) AS p90,
    quantile_cont(diff_order_date, 0.99) AS p99
FROM f_order
JOIN ${completion_days} USING (order_id)
JOIN d_product USING (product_id)
WHERE diff_order_date IS NOT NULL
GROUP BY ALL
