SELECT * EXCLUDE (verdict, raw_data) FROM {{classified_orders}} WHERE verdict = 'valid'
