-- Attributes come from the raw layer, failing that from staging, failing that from the dimension.
SELECT DISTINCT ON (customer_id) customer_id, customer_name, region
FROM (
    SELECT *, 1 AS choice FROM {{latest_customers}}
    UNION ALL BY NAME SELECT *, 2 AS choice FROM {{current_customers}}
    UNION ALL BY NAME SELECT *, 3 AS choice FROM dim_customer
)
ORDER BY choice
