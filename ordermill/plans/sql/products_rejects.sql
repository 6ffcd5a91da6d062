SELECT * FROM {{all_rejects}} WHERE source_table = 'PRODUCTS_RAW'
