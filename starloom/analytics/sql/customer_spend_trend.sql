WITH spend AS (
    SELECT
        customer_id,
        report_period,
        (report_period || '-01')::DATE AS first_day,
        coalesce(customer_money, 0) AS money
    FROM ${monthly_spend}
),
history AS (
    SELECT now.*, past.money AS past_money, date_diff('month', past.first_day, now.first_day) AS ago
    FROM spend now
    JOIN spend past ON past.customer_id = now.customer_id AND past.first_day <= now.first_day
)
SELECT
    customer_id,
    report_period,
    money AS customer_money,
    sum(if(ago = 1, past_money, 0))::DECIMAL(25, 2) AS previous_money,
    sum(if(ago < 3, past_money, 0))::DECIMAL(25, 2) AS three_month_money,
    sum(past_money)::DECIMAL(25, 2) AS lifetime_money,
    min(nullif(ago, 0))::INT AS months_since_last
FROM history
GROUP BY ALL
