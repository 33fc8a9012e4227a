SELECT * FROM ${monthly_spend} JOIN ${all_time_favourites} USING (customer_id)
