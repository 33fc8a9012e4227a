WITH winners AS (
    SELECT DISTINCT ON (product_name, product_description, product_price) *, true AS arrived
    FROM ${staged_records}
    WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
    ORDER BY order_created_date DESC, product_type DESC
)
SELECT
    coalesce(
        d.product_id,
        coalesce(max(d.product_id) OVER (), 0) + row_number() OVER (
            PARTITION BY d.product_id ORDER BY product_name, product_description, product_price
        )
    ) AS product_id,
    d.product_id AS old_id,
    product_name,
    product_description,
    if(arrived, w.product_type, d.product_type) AS product_type,
    product_price,
    if(arrived, TIMESTAMPTZ '2024-07-15 00:00:00+00', d.load_dttm) AS load_dttm,
    CASE WHEN old_id IS NULL THEN 'inserted' WHEN arrived THEN 'updated' ELSE 'kept' END AS action
FROM d_product d
FULL JOIN winners w USING (product_name, product_description, product_price)
