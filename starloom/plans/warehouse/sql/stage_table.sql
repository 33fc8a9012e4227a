SELECT *, TIMESTAMPTZ '2024-07-15 00:00:00+00' AS load_dttm FROM ${resolve_order_keys}
