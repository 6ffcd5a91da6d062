SELECT fields[1] AS customer_id, fields[2] AS customer_name, fields[3] AS region, file_name
FROM {{feed_records}}
WHERE folder = 'customers' AND len(fields) = 3
