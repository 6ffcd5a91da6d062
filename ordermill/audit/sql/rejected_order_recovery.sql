WITH rejected AS (
    SELECT {{parse_integer(raw_text)}} AS order_id, count(*) AS times_rejected,
           min(rejected_at) AS first_rejected_at
    FROM {{rejected_fields}}
    WHERE field_name = 'order_id' AND order_id IS NOT NULL
    GROUP BY ALL
),
loaded AS (SELECT order_id, min(load_timestamp) AS loaded_at FROM fact_order GROUP BY ALL)
SELECT *,
       CASE WHEN loaded_at >= first_rejected_at THEN 'recovered'
            WHEN loaded_at < first_rejected_at THEN 'loaded_earlier'
            WHEN order_id IN (SELECT order_id FROM orders_stg) THEN 'staged'
            ELSE 'lost' END AS outcome
FROM rejected
LEFT JOIN loaded USING (order_id)
