WITH dated AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, order_month) AS months_since
    FROM {{monthly_report}}
),
slots AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(
               0, date_diff('month', cohort_month, (SELECT max(order_month) FROM dated))
           )) AS months_since
    FROM dated
    GROUP BY cohort_month
)
SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue,
       active_customers / cohort_size AS retention
FROM slots
LEFT JOIN dated USING (cohort_month, months_since)
GROUP BY cohort_month, slots.months_since, cohort_size
