WITH buyers AS (
    SELECT list(DISTINCT order_month) AS active_months FROM {{monthly_report}} GROUP BY customer_id
),
slots AS (
    SELECT active_months,
           unnest((
               SELECT list(DISTINCT date_trunc('month', order_date)::DATE) FROM {{report_days}}
           )) AS order_month
    FROM buyers
),
states AS (
    SELECT order_month, list_contains(active_months, order_month) AS is_active,
           list_contains(active_months, (order_month - INTERVAL 1 MONTH)::DATE) AS was_active,
           order_month = list_min(active_months) AS is_new
    FROM slots
)
SELECT order_month, count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained_customers,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returning_customers,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM states
GROUP BY order_month
