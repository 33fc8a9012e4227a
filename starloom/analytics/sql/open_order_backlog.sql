WITH orders AS (
    SELECT craftsman_id, order_created_date AS opens, order_completion_date AS closes
    FROM f_order
    WHERE coalesce(closes, opens) >= opens
),
busy_days AS (SELECT DISTINCT craftsman_id, unnest([opens, closes]) AS backlog_date FROM orders)
SELECT
    craftsman_id,
    backlog_date,
    count(*) FILTER (opens = backlog_date) AS opened,
    count(*) FILTER (closes = backlog_date) AS closed,
    count(*) FILTER (closes IS NULL OR closes > backlog_date) AS open_orders
FROM busy_days
JOIN orders USING (craftsman_id)
WHERE opens <= backlog_date
GROUP BY ALL
