WITH monthly AS (
    SELECT category, order_month, sum(sales_amount)::DECIMAL(22, 2) AS revenue
    FROM {{monthly_report}}
    GROUP BY ALL
)
SELECT this.*,
       this.revenue::DOUBLE
           / nullif(sum(this.revenue) OVER (PARTITION BY this.order_month), 0) AS revenue_share,
       (this.revenue - last_month.revenue)::DOUBLE / nullif(last_month.revenue, 0) AS month_growth,
       (this.revenue - last_year.revenue)::DOUBLE / nullif(last_year.revenue, 0) AS year_growth
FROM monthly AS this
LEFT JOIN monthly AS last_month
    ON last_month.category = this.category
    AND last_month.order_month = this.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly AS last_year
    ON last_year.category = this.category
    AND last_year.order_month = this.order_month - INTERVAL 1 YEAR
