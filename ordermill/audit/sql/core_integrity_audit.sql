WITH facts AS (
    SELECT *,
           customer_key NOT IN (SELECT customer_key FROM dim_customer) AS no_customer,
           product_key NOT IN (SELECT product_key FROM dim_product) AS no_product,
           (
               SELECT NOT bool_or(
                   staged.order_date = fact.order_date AND staged.quantity = fact.quantity
                   AND staged.sales_amount = fact.sales_amount
               )
               FROM orders_stg AS staged
               WHERE staged.order_id = fact.order_id
           ) AS differs
    FROM fact_order AS fact
),
checks AS (
    SELECT count(*) AS rows_checked,
           count(*) - count(DISTINCT order_id) AS duplicate_order_id,
           count(*) FILTER (no_customer) AS missing_customer,
           count(*) FILTER (no_product) AS missing_product,
           count(*) FILTER (no_customer OR no_product) AS missing_from_report,
           count(*) FILTER (quantity <= 0) AS nonpositive_quantity,
           count(*) FILTER (sales_amount < 0) AS negative_amount,
           count(*) FILTER (load_timestamp::DATE < order_date) AS loaded_before_ordered,
           count(*) FILTER (differs) AS differs_from_staging
    FROM facts
)
SELECT check_name, rows_checked, violations, violations = 0 AS passed
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE rows_checked) INTO NAME check_name VALUE violations)
