WITH documents AS (
    SELECT raw_data, min(rejected_at) AS first_rejected_at
    FROM rejected_records
    WHERE source_table = 'ORDERS_RAW' AND json_valid(raw_data)
    GROUP BY ALL
),
stripped AS (
    SELECT first_rejected_at, [
        trim(json_extract_string(raw_data, '$.' || name), E'" \t\n\r\f' || chr(11))
        FOR name IN ['order_id', 'customer_id', 'product_id',
                     'order_date', 'quantity', 'sales_amount']
    ] AS fields
    FROM documents
),
mended AS (
    SELECT first_rejected_at, fields[1] AS order_id, fields[2] AS customer_id,
           fields[3] AS product_id,
           if(fields[4] SIMILAR TO '\d{4}/\d+/\d+', replace(fields[4], '/', '-'), fields[4])
               AS order_date,
           fields[5] AS quantity,
           regexp_replace(
               if(fields[6] SIMILAR TO '\$?\d{1,3}( \d{3})+(\.\d+)?',
                  replace(fields[6], ' ', ''), fields[6]),
               '^\$', '') AS sales_amount
    FROM stripped
),
valid AS (
    SELECT *, {{parse_integer(order_id)}} AS id
    FROM mended
    WHERE id IS NOT NULL AND {{parse_integer(customer_id)}} IS NOT NULL
      AND {{parse_integer(product_id)}} IS NOT NULL AND {{parse_date(order_date)}} IS NOT NULL
      AND {{parse_integer(quantity)}} > 0 AND {{parse_money(sales_amount)}} >= 0
),
arrived (id) AS (
    SELECT order_id FROM {{orders_clean}}
    UNION SELECT order_id FROM orders_stg
    UNION SELECT order_id FROM fact_order
)
SELECT DISTINCT ON (id) * EXCLUDE (first_rejected_at, id), '(quarantine)' AS file_name,
       TIMESTAMP '2025-01-01 06:00:00' AS load_timestamp
FROM valid
ANTI JOIN arrived USING (id)
ORDER BY first_rejected_at DESC, order_id DESC, customer_id DESC, product_id DESC,
         order_date DESC, quantity DESC, sales_amount DESC
