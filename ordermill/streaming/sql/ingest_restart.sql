WITH records AS (FROM {{feed_records}} WHERE folder IN ('customers', 'products', 'orders')),
arrivals AS (
    SELECT max(arrived_at)::DATE AS day
    FROM feed_lines
    WHERE folder IN ('customers', 'products', 'orders')
    GROUP BY folder, file_name
)
SELECT folder, file_name,
       if(max(arrival)::DATE = (SELECT min(day) FROM arrivals), 1, 2) AS landed_in_run,
       count(*) AS row_count
FROM records
WHERE len(fields) = if(folder = 'orders', 6, 3)
GROUP BY folder, file_name
