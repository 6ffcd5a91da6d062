WITH landed AS (
    SELECT 'CUSTOMERS' AS entity, load_timestamp, verdict FROM {{classified_customers}}
    UNION ALL SELECT 'PRODUCTS', load_timestamp, verdict FROM {{classified_products}}
    UNION ALL SELECT 'ORDERS', load_timestamp, verdict FROM {{classified_orders}}
    UNION ALL SELECT 'CUSTOMERS', load_timestamp, 'latest' FROM {{latest_customers}}
    UNION ALL SELECT 'PRODUCTS', load_timestamp, 'latest' FROM {{latest_products}}
    UNION ALL SELECT 'ORDERS', load_timestamp, 'latest' FROM {{latest_orders}}
),
months AS (
    SELECT entity, date_trunc('month', load_timestamp)::DATE AS load_month,
           count(*) FILTER (NOT is_old AND verdict <> 'latest') AS recent,
           count(*) FILTER (is_old AND verdict = 'latest') AS needed,
           count(*) FILTER (is_old AND verdict = 'valid') AS old_valid,
           count(*) FILTER (is_old AND verdict IN ('rejected', 'unaccounted')) AS invalid_rows
    FROM (SELECT *, load_timestamp < TIMESTAMP '2024-08-01 06:00:00' AS is_old FROM landed)
    GROUP BY ALL
)
SELECT entity, load_month, recent + needed AS rows_kept, old_valid - needed AS superseded_rows,
       invalid_rows
FROM months
