-- The keys of the mart that a refresh at the mark has left. Incomplete rows are not in it.
SELECT customer_id, report_period
FROM ${joined_orders}
WHERE NOT is_changed AND COLUMNS('^customer_|^report_period') IS NOT NULL
GROUP BY ALL
HAVING count(product_price) > 0 AND count(product_type) > 0
