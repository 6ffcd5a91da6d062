SELECT * FROM {{all_rejects}} WHERE source_table = 'ORDERS_RAW'
