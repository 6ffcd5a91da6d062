WITH lags AS (
    SELECT DISTINCT ON (order_id) date_trunc('week', load_timestamp)::DATE AS week_start,
           (load_timestamp::DATE - order_date)::INTEGER AS days
    FROM {{orders_clean}}
    ORDER BY load_timestamp, order_date
)
SELECT week_start, count(*) AS orders, count(*) FILTER (days > 1) AS late_orders,
       count(*) FILTER (days < 0) AS future_orders,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag,
       list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_lag,
       max(days) AS max_lag
FROM lags
GROUP BY week_start
