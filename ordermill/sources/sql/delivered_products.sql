SELECT fields[1] AS product_id, fields[2] AS product_name, fields[3] AS category, file_name
FROM {{feed_records}}
WHERE folder = 'products' AND len(fields) = 3
