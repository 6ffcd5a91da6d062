SELECT * FROM customers_stg UNION ALL BY NAME SELECT * FROM {{customers_changed}}
