WITH listed AS (
    SELECT DISTINCT ON (customer_name, customer_email) *, true AS arrived
    FROM ext_customers
    WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
    ORDER BY customer_address DESC, customer_birthday DESC
)
SELECT
    coalesce(
        d.customer_id,
        coalesce(max(d.customer_id) OVER (), 0)
        + row_number() OVER (PARTITION BY d.customer_id ORDER BY customer_name, customer_email)
    ) AS customer_id,
    customer_name,
    if(arrived, w.customer_address, d.customer_address) AS customer_address,
    if(arrived, w.customer_birthday, d.customer_birthday) AS customer_birthday,
    customer_email,
    if(
        arrived AND (
            d.customer_id IS NULL
            OR w.customer_address IS DISTINCT FROM d.customer_address
            OR w.customer_birthday IS DISTINCT FROM d.customer_birthday
        ),
        TIMESTAMPTZ '2024-07-15 00:00:00+00',
        d.load_dttm
    ) AS load_dttm
FROM d_customer d
FULL JOIN listed w USING (customer_name, customer_email)
