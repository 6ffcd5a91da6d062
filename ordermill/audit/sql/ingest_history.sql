SELECT entity, file_name, count(*) AS row_count, max(load_timestamp) AS last_load_time
FROM {{classified_rows}}
GROUP BY ALL
