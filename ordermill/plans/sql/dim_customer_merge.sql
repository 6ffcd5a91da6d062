SELECT * FROM dim_customer ANTI JOIN customers_stg USING (customer_id)
UNION ALL
SELECT coalesce(
           customer_key,
           (SELECT greatest(max(customer_key), 0) FROM dim_customer)
               + row_number() OVER (PARTITION BY customer_key ORDER BY customer_id)
       ),
       customer_id, staged.customer_name, staged.region, TIMESTAMP '2025-01-01 06:00:00'
FROM {{current_customers}} AS staged
LEFT JOIN dim_customer USING (customer_id)
