SELECT *, (SELECT coalesce(max(load_seq), 0) + 1 FROM customers_stg) AS load_seq
FROM (
    SELECT customer_id, customer_name, region FROM {{latest_customers}}
    EXCEPT
    SELECT customer_id, customer_name, region FROM {{current_customers}}
)
