SELECT entity, file_name, raw_data FROM {{classified_rows}}
