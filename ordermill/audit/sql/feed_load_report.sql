WITH headers (folder, header) AS (VALUES
    ('customers', 'customer_id,customer_name,region'),
    ('products', 'product_id,product_name,category'),
    ('orders', 'order_id,customer_id,product_id,order_date,quantity,sales_amount')
),
files AS (
    SELECT folder, file_name, arg_min(line_text, line_no) AS first_line, count(*) - 1 AS rows_parsed
    FROM feed_lines
    GROUP BY ALL
),
errors AS (
    SELECT folder, file_name, count(*) AS failed, min(line_no) AS first_error_line
    FROM {{feed_malformed_lines}}
    GROUP BY ALL
)
SELECT folder, file_name, lower(first_line) IN (header, chr(65279) || header) AS header_ok,
       rows_parsed, rows_parsed - coalesce(failed, 0) AS rows_loaded,
       coalesce(failed, 0) AS error_count, first_error_line,
       CASE WHEN rows_parsed = 0 THEN 'EMPTY' WHEN error_count = 0 THEN 'LOADED'
            WHEN rows_loaded = 0 THEN 'LOAD_FAILED' ELSE 'PARTIALLY_LOADED' END AS status
FROM files
JOIN headers USING (folder)
LEFT JOIN errors USING (folder, file_name)
