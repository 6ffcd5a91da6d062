WITH report AS {{sales_report}},
days AS {{report_days}},
series AS (
    SELECT category, isodow(order_date) AS weekday, order_date - DATE '1970-01-01' AS x,
           coalesce(sum(quantity), 0)::DOUBLE AS y
    FROM (
        SELECT category, unnest((SELECT list(order_date) FROM days)) AS order_date
        FROM (SELECT DISTINCT category FROM report)
    )
    LEFT JOIN report USING (category, order_date)
    GROUP BY ALL
),
means AS (SELECT category, weekday, avg(x) AS mean_x, avg(y) AS mean_y FROM series GROUP BY ALL),
trends AS (
    SELECT category, sum((x - mean_x) * (y - mean_y)) / sum((x - mean_x) ** 2) AS daily_trend,
           (SELECT max(order_date) FROM days) + unnest(range(1, 29))::INTEGER AS forecast_date
    FROM series
    JOIN means USING (category, weekday)
    GROUP BY category
    HAVING count(*) >= 14
)
SELECT trends.category, forecast_date,
       greatest(mean_y + daily_trend * (forecast_date - DATE '1970-01-01' - mean_x), 0)
           AS forecast_units,
       daily_trend
FROM trends
JOIN means ON means.category = trends.category AND weekday = isodow(forecast_date)
