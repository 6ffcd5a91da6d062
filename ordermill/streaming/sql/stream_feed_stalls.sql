SELECT entity, stalled_after, resumed_at,
       (epoch_us(resumed_at) - epoch_us(stalled_after)) // 1000000 AS stall_seconds, catch_up_rows
FROM (
    SELECT entity, load_timestamp AS resumed_at, count(*) AS catch_up_rows,
           lag(load_timestamp) OVER (PARTITION BY entity ORDER BY load_timestamp) AS stalled_after
    FROM {{classified_rows}}
    GROUP BY entity, load_timestamp
)
WHERE resumed_at > stalled_after + INTERVAL 36 HOUR
