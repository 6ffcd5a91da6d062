WITH expired AS (
    SELECT customer_id, max(order_date) AS last_order_date
    FROM (
        SELECT customer_id, order_date FROM fact_order JOIN dim_customer USING (customer_key)
        UNION ALL SELECT customer_id, order_date FROM orders_stg
        UNION ALL SELECT customer_id, order_date FROM {{orders_clean}}
    )
    SEMI JOIN dim_customer USING (customer_id)
    GROUP BY customer_id
    HAVING last_order_date < DATE '2024-01-01'
),
quarantined AS (
    SELECT json_extract_string(document, '$.customer_id') AS customer_id,
           json_extract_string(document, '$.customer_name') AS customer_name
    FROM (
        SELECT if(json_valid(raw_data), raw_data, '{}') AS document
        FROM rejected_records
        WHERE source_table = 'CUSTOMERS_RAW'
    )
),
mentions (layer, id, name) AS (
    SELECT 'dimension', customer_id, customer_name FROM dim_customer
    UNION ALL SELECT 'staging', customer_id, customer_name FROM customers_stg
    UNION ALL SELECT 'raw', {{parse_integer(customer_id)}}, customer_name FROM customers_raw
    UNION ALL SELECT 'rejects', {{parse_integer(customer_id)}}, customer_name FROM quarantined
)
SELECT customer_id, last_order_date,
       count(*) FILTER (layer = 'dimension') AS dimension_rows,
       count(*) FILTER (layer = 'staging') AS staged_rows,
       count(*) FILTER (layer = 'raw') AS raw_rows,
       count(*) FILTER (layer = 'rejects') AS reject_rows
FROM expired
LEFT JOIN (FROM mentions WHERE {{clean_text(name)}} IS NOT NULL) ON id = customer_id
GROUP BY ALL
