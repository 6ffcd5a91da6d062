SELECT file_name, len(fields)::INTEGER AS field_count, count(*) AS line_count,
       len(fields) <> 6 AS skipped
FROM {{feed_records}}
WHERE folder = 'orders'
GROUP BY ALL
