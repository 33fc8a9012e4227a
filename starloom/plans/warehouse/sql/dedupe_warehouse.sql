WITH repointed AS (
    SELECT o.* REPLACE (
        coalesce(item.product_id, o.product_id) AS product_id,
        coalesce(seller.craftsman_id, o.craftsman_id) AS craftsman_id,
        coalesce(buyer.customer_id, o.customer_id) AS customer_id
    )
    FROM f_order o
    LEFT JOIN d_product USING (product_id)
    LEFT JOIN d_craftsman USING (craftsman_id)
    LEFT JOIN d_customer USING (customer_id)
    LEFT JOIN ${product_ids} item USING (product_name, product_description, product_price)
    LEFT JOIN ${craftsman_ids} seller USING (craftsman_name, craftsman_email)
    LEFT JOIN ${customer_ids} buyer USING (customer_name, customer_email)
)
SELECT * EXCLUDE (load_dttm), count(*) OVER copies AS merged_rows
FROM repointed
WINDOW copies AS (
    PARTITION BY product_id, craftsman_id, customer_id, order_created_date,
    if(order_created_date IS NULL, order_id, NULL)
)
QUALIFY row_number() OVER (copies ORDER BY load_dttm DESC, order_id) = 1
