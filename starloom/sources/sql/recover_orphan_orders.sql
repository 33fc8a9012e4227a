WITH
new_catalogue AS (
    SELECT COLUMNS('^(craftsman|product)_') FROM next_lookups WHERE source_table = 'src2_catalogue'
),
new_craftsmen AS (SELECT COLUMNS('^craft') FROM next_lookups WHERE source_table = 'src3_craftsmen'),
new_customers AS (SELECT COLUMNS('^cust') FROM next_lookups WHERE source_table = 'src3_customers'),
new_externals AS (SELECT COLUMNS('^cust') FROM next_lookups WHERE source_table = 'ext_customers'),
catalogue AS (
    FROM new_catalogue
    UNION ALL FROM src2_catalogue ANTI JOIN new_catalogue USING (product_id, craftsman_id)
),
craftsmen AS (
    FROM new_craftsmen UNION ALL FROM src3_craftsmen ANTI JOIN new_craftsmen USING (craftsman_id)
),
customers AS (
    FROM new_customers UNION ALL FROM src3_customers ANTI JOIN new_customers USING (customer_id)
),
externals AS (
    FROM new_externals UNION ALL FROM ext_customers ANTI JOIN new_externals USING (customer_id)
),
src2 AS (
    SELECT 'src2' AS source, *
    FROM src2_orders ANTI JOIN src2_catalogue USING (product_id, craftsman_id)
),
src3 AS (
    SELECT 'src3' AS source, * FROM src3_orders
    EXCEPT
    SELECT 'src3', * FROM src3_orders
    SEMI JOIN src3_craftsmen USING (craftsman_id) SEMI JOIN src3_customers USING (customer_id)
),
ext AS (SELECT 'ext' AS source, * FROM ext_orders ANTI JOIN ext_customers USING (customer_id)),
released AS (
    FROM src2 JOIN catalogue USING (product_id, craftsman_id)
    UNION BY NAME FROM src3 JOIN craftsmen USING (craftsman_id) JOIN customers USING (customer_id)
    UNION BY NAME FROM ext JOIN externals USING (customer_id)
),
waiting AS (
    FROM src2 ANTI JOIN catalogue USING (product_id, craftsman_id)
    UNION BY NAME FROM src3 ANTI JOIN craftsmen USING (craftsman_id)
    UNION BY NAME FROM src3 ANTI JOIN customers USING (customer_id)
    UNION BY NAME FROM ext ANTI JOIN externals USING (customer_id)
)
SELECT 'released' AS state, * FROM released
UNION BY NAME
SELECT 'waiting' AS state, * FROM waiting
