WITH fates AS (
    SELECT load_timestamp::DATE AS load_date, sales_amount,
           CASE WHEN verdict <> 'valid' THEN verdict
                WHEN row_number() OVER newest_first > 1 THEN 'superseded'
                WHEN order_id IN (SELECT order_id FROM orders_stg) THEN 'already_staged'
                WHEN order_id IN (SELECT order_id FROM fact_order) THEN 'already_loaded'
                ELSE 'new' END AS fate
    FROM {{orders_typed}}
    WINDOW newest_first AS (
        PARTITION BY verdict, order_id
        ORDER BY load_timestamp DESC, file_name DESC, customer_id DESC, product_id DESC,
                 order_date DESC, quantity DESC, sales_amount DESC
    )
)
SELECT load_date, fate, count(*) AS row_count,
       coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS sales_amount
FROM fates
GROUP BY load_date, fate
