SELECT coalesce(
    timezone('UTC', max(greatest(craftsman_load_dttm, product_load_dttm, customer_load_dttm))),
    '2024-07-15'
)::DATE AS load_dttm
FROM ${joined_orders}
WHERE is_changed AND changed_at <= TIMESTAMPTZ '2024-07-15 00:00:00+00'
