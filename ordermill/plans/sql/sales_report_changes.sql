WITH earlier AS {{sales_report}},
later AS {{daily_run}},
changes AS (
    SELECT *, 'update_before' AS change_type FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL
    SELECT *, if(order_id IN (SELECT order_id FROM earlier), 'update_after', 'insert')
    FROM (FROM later EXCEPT ALL FROM earlier)
)
SELECT *, count(*) AS copies FROM changes GROUP BY ALL
