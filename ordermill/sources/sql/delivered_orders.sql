SELECT fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS product_id,
       fields[4] AS order_date, fields[5] AS quantity, fields[6] AS sales_amount, file_name
FROM {{feed_records}}
WHERE folder = 'orders' AND len(fields) = 6
