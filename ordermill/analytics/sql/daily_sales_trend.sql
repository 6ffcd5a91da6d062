WITH report AS {{sales_report}},
slots AS (
    SELECT region, unnest((SELECT list(order_date) FROM {{report_days}})) AS order_date
    FROM (SELECT DISTINCT region FROM report)
),
daily AS (
    SELECT region, order_date AS sales_date, count(order_id) AS orders,
           coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM slots
    LEFT JOIN report USING (region, order_date)
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (
           PARTITION BY region ORDER BY sales_date RANGE INTERVAL 6 DAY PRECEDING
       )::DECIMAL(22, 2) AS revenue_7d,
       sum(revenue) OVER (
           PARTITION BY region, year(sales_date) ORDER BY sales_date
       )::DECIMAL(22, 2) AS revenue_ytd
FROM daily
