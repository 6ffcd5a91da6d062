-- Attributes come from the raw layer, failing that from staging, failing that from the dimension.
SELECT DISTINCT ON (product_id) product_id, product_name, category
FROM (
    SELECT *, 1 AS choice FROM {{latest_products}}
    UNION ALL BY NAME SELECT *, 2 AS choice FROM {{current_products}}
    UNION ALL BY NAME SELECT *, 3 AS choice FROM dim_product
)
ORDER BY choice
