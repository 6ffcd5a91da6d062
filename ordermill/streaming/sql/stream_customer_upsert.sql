-- New keys follow the ids as long as the whole stream fits into one batch.
SELECT * FROM dim_customer ANTI JOIN {{customers_clean}} USING (customer_id)
UNION ALL
SELECT coalesce(
           customer_key,
           (SELECT greatest(max(customer_key), 0) FROM dim_customer)
               + row_number() OVER (PARTITION BY customer_key ORDER BY customer_id)
       ),
       customer_id, latest.customer_name, latest.region, load_timestamp
FROM {{latest_customers}} AS latest
LEFT JOIN dim_customer USING (customer_id)
