WITH winners AS (
    SELECT DISTINCT ON (craftsman_name, craftsman_email) *, true AS arrived
    FROM ${staged_records}
    WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
    ORDER BY order_created_date DESC, craftsman_address DESC, craftsman_birthday DESC
)
SELECT
    coalesce(
        d.craftsman_id,
        coalesce(max(d.craftsman_id) OVER (), 0)
        + row_number() OVER (PARTITION BY d.craftsman_id ORDER BY craftsman_name, craftsman_email)
    ) AS craftsman_id,
    d.craftsman_id AS old_id,
    craftsman_name,
    if(arrived, w.craftsman_address, d.craftsman_address) AS craftsman_address,
    if(arrived, w.craftsman_birthday, d.craftsman_birthday) AS craftsman_birthday,
    craftsman_email,
    if(arrived, TIMESTAMPTZ '2024-07-15 00:00:00+00', d.load_dttm) AS load_dttm,
    CASE WHEN old_id IS NULL THEN 'inserted' WHEN arrived THEN 'updated' ELSE 'kept' END AS action
FROM d_craftsman d
FULL JOIN winners w USING (craftsman_name, craftsman_email)
