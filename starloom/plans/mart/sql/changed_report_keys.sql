SELECT
    customer_id,
    report_period,
    count(*) AS count_order,
    count(*) FILTER (is_changed) AS changed_orders,
    count(*) FILTER (order_load_dttm > mark) AS by_order,
    count(*) FILTER (customer_load_dttm > mark) AS by_customer,
    count(*) FILTER (craftsman_load_dttm > mark) AS by_craftsman,
    count(*) FILTER (product_load_dttm > mark) AS by_product,
    bool_and(is_changed) AS is_new
FROM (SELECT *, TIMESTAMPTZ '2024-06-01 00:00:00+00' AS mark FROM ${joined_orders})
GROUP BY ALL
HAVING bool_or(is_changed)
