SELECT craftsman_name, craftsman_email, min(craftsman_id) AS craftsman_id
FROM d_craftsman
GROUP BY ALL
