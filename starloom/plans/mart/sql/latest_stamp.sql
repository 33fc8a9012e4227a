SELECT order_id, COLUMNS('.*_load_dttm'), changed_at FROM ${joined_orders}
