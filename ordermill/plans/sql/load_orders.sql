SELECT * FROM orders_stg UNION ALL BY NAME SELECT * FROM {{orders_new}}
