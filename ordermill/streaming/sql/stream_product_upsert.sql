-- New keys follow the ids as long as the whole stream fits into one batch.
SELECT * FROM dim_product ANTI JOIN {{products_clean}} USING (product_id)
UNION ALL
SELECT coalesce(
           product_key,
           (SELECT greatest(max(product_key), 0) FROM dim_product)
               + row_number() OVER (PARTITION BY product_key ORDER BY product_id)
       ),
       product_id, latest.product_name, latest.category, load_timestamp
FROM {{latest_products}} AS latest
LEFT JOIN dim_product USING (product_id)
