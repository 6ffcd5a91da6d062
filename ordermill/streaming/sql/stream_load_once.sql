WITH files AS (
    SELECT file_name, max(arrived_at) AS load_timestamp
    FROM feed_lines
    WHERE folder = 'orders'
    GROUP BY ALL
)
SELECT *
FROM {{delivered_orders}}
JOIN files USING (file_name)
WHERE load_timestamp::DATE = (SELECT max(load_timestamp)::DATE FROM files)
