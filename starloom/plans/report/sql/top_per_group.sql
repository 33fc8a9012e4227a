SELECT * EXCLUDE (rank_count_craftsman_orders)
FROM ${rank_craftsmen}
WHERE rank_count_craftsman_orders = 1
