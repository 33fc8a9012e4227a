-- All but order_id. The merged dimensions take the place of the given ones for the order merge.
-- Their new ids are moved beyond bigint, away from any that an order already uses.
WITH
d_craftsman AS (
    SELECT * EXCLUDE (old_id, load_dttm, action)
        REPLACE (craftsman_id + if(old_id IS NULL, 1::HUGEINT << 64, 0) AS craftsman_id)
    FROM ${upsert_craftsmen}
),
d_product AS (
    SELECT * EXCLUDE (old_id, load_dttm, action)
        REPLACE (product_id + if(old_id IS NULL, 1::HUGEINT << 64, 0) AS product_id)
    FROM ${upsert_products}
),
d_customer AS (
    SELECT * EXCLUDE (old_id, load_dttm, action)
        REPLACE (customer_id + if(old_id IS NULL, 1::HUGEINT << 64, 0) AS customer_id)
    FROM ${upsert_customers}
)
SELECT old_id AS old_order_id, * EXCLUDE (old_id, product_id, craftsman_id, customer_id, action)
FROM ${upsert_orders}
LEFT JOIN d_craftsman USING (craftsman_id)
LEFT JOIN d_product USING (product_id)
LEFT JOIN d_customer USING (customer_id)
