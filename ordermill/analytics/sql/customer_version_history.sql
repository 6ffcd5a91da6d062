WITH landed AS (
    SELECT DISTINCT ON (customer_id, load_timestamp) *
    FROM {{customers_clean}}
    ORDER BY file_name DESC, customer_name DESC, region DESC
),
changes AS (
    FROM landed
    QUALIFY [customer_name, region] IS DISTINCT FROM
            lag([customer_name, region]) OVER (PARTITION BY customer_id ORDER BY load_timestamp)
)
SELECT customer_id, row_number() OVER in_time::INTEGER AS version_no, customer_name, region,
       load_timestamp AS valid_from, lead(load_timestamp) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY load_timestamp)
