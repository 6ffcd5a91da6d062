WITH starts AS (
    SELECT customer_key, order_date AS spell_start
    FROM fact_order
    QUALIFY coalesce(
        order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) > 30, true
    )
)
SELECT starts.customer_key, spell_start, max(order_date) AS spell_end, count(*) AS orders,
       sum(sales_amount)::DECIMAL(22, 2) AS revenue
FROM fact_order
ASOF JOIN starts ON fact_order.customer_key = starts.customer_key AND order_date >= spell_start
GROUP BY ALL
