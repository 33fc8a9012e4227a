WITH mentions AS (
    SELECT
        source,
        unnest(['craftsman', 'product', 'customer']) AS entity,
        unnest([r.craftsman_id, r.product_id, r.customer_id]) AS source_id,
        unnest([seller.craftsman_id, item.product_id, buyer.customer_id]) AS warehouse_id
    FROM (SELECT DISTINCT * FROM ${records_by_source}) r
    LEFT JOIN ${craftsman_ids} seller USING (craftsman_name, craftsman_email)
    LEFT JOIN ${product_ids} item USING (product_name, product_description, product_price)
    LEFT JOIN ${customer_ids} buyer USING (customer_name, customer_email)
)
SELECT *, count(*) AS records FROM mentions WHERE source_id IS NOT NULL GROUP BY ALL
