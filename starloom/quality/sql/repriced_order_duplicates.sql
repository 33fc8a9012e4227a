SELECT
    min(order_id) AS first_order_id,
    customer_id, craftsman_id, order_created_date, product_name,
    arg_min(product_price, order_id) AS first_price,
    count(*) AS count_order,
    count(DISTINCT product_price) AS count_prices,
    (sum(product_price) - first_price)::DECIMAL(25, 2) AS excess_money
FROM ${priced_dated_orders}
GROUP BY customer_id, craftsman_id, order_created_date, product_name, product_description
HAVING count_prices > 1
