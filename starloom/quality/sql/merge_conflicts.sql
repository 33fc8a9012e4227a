WITH records AS ${staged_records}
SELECT *
FROM (
    SELECT
        'craftsman', craftsman_name, craftsman_email, NULL,
        count(DISTINCT (craftsman_address, craftsman_birthday)), count(*)
    FROM records
    GROUP BY craftsman_name, craftsman_email
    UNION ALL
    SELECT
        'customer', customer_name, customer_email, NULL,
        count(DISTINCT (customer_address, customer_birthday)), count(*)
    FROM records
    GROUP BY customer_name, customer_email
    UNION ALL
    SELECT
        'product', product_name, product_description, product_price,
        count(DISTINCT [product_type]), count(*)
    FROM records
    WHERE product_price IS NOT NULL
    GROUP BY product_name, product_description, product_price
) AS conflicts (dimension, key_name, key_detail, key_price, variants, records)
WHERE variants > 1 AND key_name IS NOT NULL AND key_detail IS NOT NULL
