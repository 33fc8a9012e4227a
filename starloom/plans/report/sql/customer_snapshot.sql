SELECT DISTINCT ON (customer_id) months.* REPLACE (
    favourites.top_product_category AS top_product_category,
    favourites.top_craftsman_id::VARCHAR AS top_craftsman_id
)
FROM ${customer_report} months
JOIN ${all_time_favourites} favourites USING (customer_id)
ORDER BY report_period DESC
