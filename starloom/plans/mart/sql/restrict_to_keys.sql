SELECT * FROM f_order SEMI JOIN ${affected_keys} USING (customer_id)
