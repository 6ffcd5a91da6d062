SELECT order_month, category, orders, customers AS buyers FROM {{sales_cube}} WHERE region IS NULL
