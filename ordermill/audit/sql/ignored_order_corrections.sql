SELECT order_id,
       concat_ws(
           ',',
           if(sent.customer_id <> staged.customer_id, 'customer_id', NULL),
           if(sent.product_id <> staged.product_id, 'product_id', NULL),
           if(sent.order_date <> staged.order_date, 'order_date', NULL),
           if(sent.quantity <> staged.quantity, 'quantity', NULL),
           if(sent.sales_amount <> staged.sales_amount, 'sales_amount', NULL)
       ) AS changed_fields,
       sent.quantity - staged.quantity AS quantity_change,
       (sent.sales_amount - staged.sales_amount)::DECIMAL(13, 2) AS amount_change,
       file_name
FROM orders_stg AS staged
JOIN {{latest_orders}} AS sent USING (order_id)
WHERE changed_fields <> ''
