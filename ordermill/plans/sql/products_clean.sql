SELECT * EXCLUDE (verdict, raw_data) FROM {{classified_products}} WHERE verdict = 'valid'
