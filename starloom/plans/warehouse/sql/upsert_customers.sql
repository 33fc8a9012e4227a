WITH winners AS (
    SELECT DISTINCT ON (customer_name, customer_email) *, true AS arrived
    FROM ${staged_records}
    WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
    ORDER BY order_created_date DESC, customer_address DESC, customer_birthday DESC
)
SELECT
    coalesce(
        d.customer_id,
        coalesce(max(d.customer_id) OVER (), 0)
        + row_number() OVER (PARTITION BY d.customer_id ORDER BY customer_name, customer_email)
    ) AS customer_id,
    d.customer_id AS old_id,
    customer_name,
    if(arrived, w.customer_address, d.customer_address) AS customer_address,
    if(arrived, w.customer_birthday, d.customer_birthday) AS customer_birthday,
    customer_email,
    if(arrived, TIMESTAMPTZ '2024-07-15 00:00:00+00', d.load_dttm) AS load_dttm,
    CASE WHEN old_id IS NULL THEN 'inserted' WHEN arrived THEN 'updated' ELSE 'kept' END AS action
FROM d_customer d
FULL JOIN winners w USING (customer_name, customer_email)
