WITH fields AS (
    SELECT 'CUSTOMERS' AS entity, unnest(['customer_id', 'customer_name', 'region']) AS field_name
    UNION ALL
    SELECT 'PRODUCTS', unnest(['product_id', 'product_name', 'category'])
    UNION ALL
    SELECT 'ORDERS', unnest(
        ['order_id', 'customer_id', 'product_id', 'order_date', 'quantity', 'sales_amount']
    )
),
cells AS (
    SELECT *, count(raw_text) OVER (PARTITION BY entity, field_name, raw_text) AS frequency
    FROM {{raw_values}}
)
SELECT lower(entity) || '_raw' AS table_name, field_name AS column_name,
       count(frequency) AS row_count,
       count(frequency) - count(raw_text) AS null_count,
       count(*) FILTER (trim(raw_text, ' ') = '') AS blank_count,
       count(*) FILTER (trim(raw_text, ' ') <> '' AND (raw_text LIKE ' %' OR raw_text LIKE '% '))
           AS padded_count,
       count(DISTINCT raw_text) AS distinct_count,
       max(length(raw_text))::INTEGER AS max_length,
       first(raw_text ORDER BY frequency DESC, raw_text) AS top_value,
       coalesce(max(frequency), 0) AS top_count
FROM fields
LEFT JOIN cells USING (entity, field_name)
GROUP BY entity, field_name
