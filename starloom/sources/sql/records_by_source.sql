-- One record per matching combination of rows, repeats included.
SELECT 'src1' AS source, * FROM src1_orders_wide
UNION ALL BY NAME
SELECT 'src2' AS source, * FROM src2_orders JOIN src2_catalogue USING (product_id, craftsman_id)
UNION ALL BY NAME
SELECT 'src3' AS source, *
FROM src3_orders JOIN src3_craftsmen USING (craftsman_id) JOIN src3_customers USING (customer_id)
UNION ALL BY NAME
SELECT 'ext' AS source, * FROM ext_orders JOIN ext_customers USING (customer_id)
