WITH landed AS (SELECT entity, load_timestamp::DATE AS load_date FROM {{classified_rows}}),
calendar AS (
    SELECT entity,
           unnest(generate_series(
               (SELECT min(load_date) FROM landed),
               (SELECT max(load_date) FROM landed),
               INTERVAL 1 DAY
           ))::DATE AS load_date
    FROM (SELECT DISTINCT entity FROM landed)
),
daily AS (
    SELECT entity, load_date, count(landed.entity) AS row_count
    FROM calendar
    LEFT JOIN landed USING (entity, load_date)
    GROUP BY ALL
)
SELECT *,
       if(count(*) OVER earlier = 4, median(row_count) OVER earlier, NULL) AS usual_rows,
       CASE WHEN usual_rows IS NULL THEN NULL
            WHEN row_count > 2 * usual_rows THEN 'high'
            WHEN row_count < usual_rows / 2 THEN 'low'
            ELSE 'usual' END AS volume
FROM daily
WINDOW earlier AS (
    PARTITION BY entity, weekday(load_date)
    ORDER BY load_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
)
