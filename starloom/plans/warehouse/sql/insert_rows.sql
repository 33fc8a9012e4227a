WITH newcomers AS (
    SELECT DISTINCT ON (craftsman_name, craftsman_email) * EXCLUDE (craftsman_id)
    FROM src3_craftsmen
    ANTI JOIN d_craftsman USING (craftsman_name, craftsman_email)
    WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
    ORDER BY craftsman_address DESC, craftsman_birthday DESC
)
SELECT * FROM d_craftsman
UNION ALL BY NAME
SELECT
    (SELECT coalesce(max(craftsman_id), 0) FROM d_craftsman)
    + row_number() OVER (ORDER BY craftsman_name, craftsman_email) AS craftsman_id,
    *,
    TIMESTAMPTZ '2024-07-15 00:00:00+00' AS load_dttm
FROM newcomers
