SELECT customer_id, row_number() OVER in_turn AS order_no, order_id, order_date, sales_amount,
       (order_date - lag(order_date) OVER in_turn)::INTEGER AS gap_days,
       sum(sales_amount) OVER in_turn::DECIMAL(22, 2) AS running_revenue
FROM {{sales_report}}
WINDOW in_turn AS (
    PARTITION BY customer_id ORDER BY order_date, order_id, sales_amount ROWS UNBOUNDED PRECEDING
)
