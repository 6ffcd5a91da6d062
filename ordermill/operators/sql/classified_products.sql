SELECT *,
       if(product_id IS NULL OR product_name IS NULL OR category IS NULL, 'rejected', 'valid')
           AS verdict
FROM (
    SELECT {{parse_integer(product_id)}} AS product_id,
           {{clean_text(product_name)}} AS product_name,
           {{clean_text(category)}} AS category,
           file_name, load_timestamp,
           json_merge_patch('{}', to_json(struct_pack(product_id, product_name, category)))::VARCHAR
               AS raw_data
    FROM products_raw
)
