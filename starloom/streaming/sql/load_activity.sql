SELECT
    load_date,
    count(*) AS count_order,
    max(load_dttm) AS last_load_dttm,
    count(*) FILTER (order_created_date < date_trunc('month', load_date)) AS earlier_month_orders,
    max(load_date - order_created_date)::INT AS max_lag_days
FROM (SELECT *, timezone('UTC', load_dttm)::DATE AS load_date FROM f_order)
GROUP BY load_date
