SELECT * FROM products_stg UNION ALL BY NAME SELECT * FROM {{products_changed}}
