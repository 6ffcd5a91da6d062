WITH files AS (
    SELECT folder, file_name, max(arrived_at) AS arrival,
           arrival < TIMESTAMP '2024-12-31 03:00:00' AS has_landed
    FROM feed_lines
    WHERE folder IN ('customers', 'products', 'orders')
    GROUP BY folder, file_name
    HAVING arrival <= TIMESTAMP '2025-01-01 06:00:00'
),
sizes AS (
    SELECT folder, file_name, count(*) AS size
    FROM {{feed_records}}
    WHERE len(fields) = if(folder = 'orders', 6, 3)
    GROUP BY ALL
)
SELECT folder, file_name, arrival AS arrived_at, if(has_landed, 'landed', 'pending') AS status,
       if(has_landed, coalesce(size, 0), 0) AS landed_rows,
       if(has_landed, 0, coalesce(size, 0)) AS pending_rows,
       if(has_landed, NULL, date_sub('second', arrival, TIMESTAMP '2025-01-01 06:00:00'))
           AS waiting_seconds
FROM files
LEFT JOIN sizes USING (folder, file_name)
