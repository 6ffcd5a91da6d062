SELECT *,
       if(customer_id IS NULL OR customer_name IS NULL OR region IS NULL, 'rejected', 'valid')
           AS verdict
FROM (
    SELECT {{parse_integer(customer_id)}} AS customer_id,
           {{clean_text(customer_name)}} AS customer_name,
           upper({{clean_text(region)}}) AS region,
           file_name, load_timestamp,
           json_merge_patch('{}', to_json(struct_pack(customer_id, customer_name, region)))::VARCHAR
               AS raw_data
    FROM customers_raw
)
