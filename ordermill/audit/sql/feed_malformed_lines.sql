SELECT folder, file_name, line_no, len(fields)::INTEGER AS field_count,
       CASE folder WHEN 'customers' THEN 3 WHEN 'products' THEN 3 WHEN 'orders' THEN 6 END
           AS expected_fields,
       line_text
FROM {{feed_records}}
WHERE field_count <> expected_fields
