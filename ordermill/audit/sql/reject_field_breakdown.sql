SELECT source_table, field_name,
       CASE WHEN raw_text IS NULL THEN 'missing'
            WHEN trim(raw_text, ' ') = '' THEN 'blank'
            WHEN field_name IN ('order_id', 'customer_id', 'product_id', 'quantity')
                 AND {{parse_integer(raw_text)}} IS NULL THEN 'unparsable'
            WHEN field_name = 'order_date' AND {{parse_date(raw_text)}} IS NULL THEN 'unparsable'
            WHEN field_name = 'sales_amount' AND {{parse_money(raw_text)}} IS NULL THEN 'unparsable'
            WHEN field_name = 'quantity' AND {{parse_integer(raw_text)}} <= 0 THEN 'out_of_range'
            WHEN field_name = 'sales_amount' AND {{parse_money(raw_text)}} < 0 THEN 'out_of_range'
       END AS problem,
       count(*) AS record_count, max(rejected_at) AS last_rejected_at
FROM {{rejected_fields}}
WHERE problem IS NOT NULL
GROUP BY ALL
