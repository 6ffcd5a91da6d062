-- What the core load appends, less the orders that could be loaded before the merge.
SELECT order_id, customer_key, product_key, order_date, quantity, sales_amount
FROM {{load_core}}
ANTI JOIN fact_order USING (order_id)
ANTI JOIN {{fact_new}} USING (order_id)
