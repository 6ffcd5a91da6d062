WITH report AS (SELECT *, max(order_date) OVER () - 90 AS cutoff FROM {{sales_report}})
SELECT customer_id, count(*) FILTER (order_date <= cutoff) AS orders,
       min(cutoff - order_date) FILTER (order_date <= cutoff)::INTEGER AS recency_days,
       bool_and(order_date <= cutoff) AS churned
FROM report
GROUP BY customer_id
HAVING bool_or(order_date <= cutoff)
