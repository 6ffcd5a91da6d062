SELECT * EXCLUDE (verdict, raw_data) FROM {{classified_customers}} WHERE verdict = 'valid'
