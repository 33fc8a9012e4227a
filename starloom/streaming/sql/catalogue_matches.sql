SELECT COLUMNS('^order_'), COLUMNS('^craftsman_'), COLUMNS('^product_'), COLUMNS('^customer_')
FROM src2_orders JOIN src2_catalogue USING (product_id, craftsman_id)
