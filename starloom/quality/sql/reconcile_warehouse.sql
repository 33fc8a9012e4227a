WITH both_sides AS (
    SELECT true AS delivered, * FROM ${staged_records}
    UNION ALL BY NAME
    SELECT false AS delivered, * FROM ${star_join}
),
states AS (
    SELECT
        COLUMNS('.*_(?:name|email|description|price|created_date)'),
        first(state ORDER BY order_completion_date DESC, order_status)
            FILTER (delivered) AS source,
        first(state ORDER BY order_completion_date DESC, order_status)
            FILTER (NOT delivered) AS warehouse
    FROM (SELECT *, (order_completion_date, order_status) AS state FROM both_sides)
    WHERE COLUMNS('.*_(?:name|email|description|price|created_date)') IS NOT NULL
    GROUP BY ALL
)
SELECT
    strftime(order_created_date, '%Y-%m') AS report_period,
    count(*) FILTER (warehouse IS NULL) AS source_only,
    count(*) FILTER (source IS NULL) AS warehouse_only,
    count(*) FILTER (source IS NOT DISTINCT FROM warehouse) AS same_state,
    count(*) - source_only - warehouse_only - same_state AS other_state
FROM states
GROUP BY report_period
