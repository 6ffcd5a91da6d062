WITH corrections AS (
    SELECT order_id, order_date, quantity, sales_amount,
           (SELECT min(customer_key) FROM dim_customer WHERE customer_id = o.customer_id)
               AS customer_key,
           (SELECT min(product_key) FROM dim_product WHERE product_id = o.product_id)
               AS product_key
    FROM {{latest_orders}} o
),
compared AS (
    SELECT f AS fact, c AS correction,
           CASE WHEN c.order_id IS NULL THEN 'unchanged'
                WHEN c.customer_key IS NULL OR c.product_key IS NULL THEN 'held'
                WHEN c.customer_key <> f.customer_key OR c.product_key <> f.product_key
                  OR c.order_date <> f.order_date OR c.quantity <> f.quantity
                  OR c.sales_amount <> f.sales_amount THEN 'corrected'
                ELSE 'unchanged' END AS outcome,
           outcome = 'corrected' AS applies
    FROM fact_order f
    LEFT JOIN corrections c ON c.order_id = f.order_id
)
SELECT fact.order_id,
       if(applies, correction.customer_key, fact.customer_key) AS customer_key,
       if(applies, correction.product_key, fact.product_key) AS product_key,
       if(applies, correction.order_date, fact.order_date) AS order_date,
       if(applies, correction.quantity, fact.quantity) AS quantity,
       if(applies, correction.sales_amount, fact.sales_amount) AS sales_amount,
       fact.load_timestamp, outcome,
       quantity - fact.quantity AS quantity_change,
       sales_amount - fact.sales_amount AS amount_change
FROM compared
