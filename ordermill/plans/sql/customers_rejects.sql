SELECT * FROM {{all_rejects}} WHERE source_table = 'CUSTOMERS_RAW'
