SELECT *,
       CASE WHEN list_count([order_id, customer_id, product_id]) < 3 OR order_date IS NULL
                 OR coalesce(sales_amount, -1) < 0 OR quantity < 1 THEN 'rejected'
            WHEN quantity IS NULL THEN 'unaccounted'
            ELSE 'valid' END AS verdict
FROM (
    SELECT {{parse_integer(order_id)}} AS order_id,
           {{parse_integer(customer_id)}} AS customer_id,
           {{parse_integer(product_id)}} AS product_id,
           {{parse_date(order_date)}} AS order_date,
           {{parse_integer(quantity)}} AS quantity,
           {{parse_money(sales_amount)}} AS sales_amount,
           file_name, load_timestamp,
           json_merge_patch('{}', to_json(struct_pack(
               order_id, customer_id, product_id, order_date, quantity, sales_amount
           )))::VARCHAR AS raw_data
    FROM orders_raw
)
