SELECT product_id, row_number() OVER best_first AS position, revenue,
       sum(revenue) OVER best_first::DECIMAL(22, 2) AS cumulative_revenue,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, sum(sales_amount)::DECIMAL(22, 2) AS revenue
    FROM {{sales_report}}
    GROUP BY ALL
)
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
