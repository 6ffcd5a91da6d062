SELECT order_id, count(*) AS rows_removed, sum(sales_amount)::DECIMAL(22, 2) AS revenue_removed
FROM (
    FROM fact_order
    QUALIFY 1 < row_number() OVER (
        PARTITION BY order_id
        ORDER BY load_timestamp,
                 customer_key DESC, product_key DESC, order_date DESC, quantity DESC,
                 sales_amount DESC
    )
)
GROUP BY order_id
