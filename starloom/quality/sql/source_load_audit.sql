WITH records AS ${records_by_source},
order_counts (source, order_rows, matched_rows) AS (
    SELECT 'src1', count(*), count(*) FROM src1_orders_wide
    UNION ALL
    SELECT 'src2', (SELECT count(*) FROM src2_orders), count(*)
    FROM src2_orders SEMI JOIN src2_catalogue USING (product_id, craftsman_id)
    UNION ALL
    SELECT 'src3', (SELECT count(*) FROM src3_orders), count(*)
    FROM src3_orders
    SEMI JOIN src3_craftsmen USING (craftsman_id)
    SEMI JOIN src3_customers USING (customer_id)
    UNION ALL
    SELECT 'ext', (SELECT count(*) FROM ext_orders), count(*)
    FROM ext_orders SEMI JOIN ext_customers USING (customer_id)
),
record_counts AS (
    SELECT source, count(*) AS copies, count(*) OVER (PARTITION BY record) AS sources
    FROM (SELECT source, struct_pack(*COLUMNS(* EXCLUDE (source))) AS record FROM records)
    GROUP BY source, record
)
SELECT
    source,
    order_rows,
    order_rows - matched_rows AS unmatched_rows,
    coalesce(sum(copies), 0)::BIGINT AS joined_records,
    count(copies) AS distinct_records,
    count(*) FILTER (sources > 1) AS shared_records
FROM order_counts
LEFT JOIN record_counts USING (source)
GROUP BY ALL
