WITH placed AS (
    SELECT order_id, customer_id, sales_amount,
           arg_max(region, version_no) FILTER (version_no = 1 OR valid_from::DATE <= order_date)
               AS region_then,
           arg_max(region, version_no) AS region_now
    FROM {{latest_orders}}
    JOIN {{customer_version_history}} USING (customer_id)
    GROUP BY ALL
)
SELECT region_then, region_now, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(sales_amount)::DECIMAL(22, 2) AS revenue
FROM placed
GROUP BY ALL
