SELECT *, (SELECT coalesce(max(load_seq), 0) + 1 FROM products_stg) AS load_seq
FROM (
    SELECT product_id, product_name, category FROM {{latest_products}}
    EXCEPT
    SELECT product_id, product_name, category FROM {{current_products}}
)
