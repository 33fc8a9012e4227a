SELECT table_name, greatest(newest, TIMESTAMPTZ '2024-06-01 00:00:00+00') AS load_dttm
FROM (
    SELECT 'd_craftsman' AS table_name, max(load_dttm) AS newest FROM d_craftsman
    UNION ALL SELECT 'd_product', max(load_dttm) FROM d_product
    UNION ALL SELECT 'd_customer', max(load_dttm) FROM d_customer
    UNION ALL SELECT 'f_order', max(load_dttm) FROM f_order
)
