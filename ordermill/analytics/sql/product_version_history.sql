WITH landed AS (
    SELECT DISTINCT ON (product_id, load_timestamp) *
    FROM {{products_clean}}
    ORDER BY file_name DESC, product_name DESC, category DESC
),
changes AS (
    FROM landed
    QUALIFY [product_name, category] IS DISTINCT FROM
            lag([product_name, category]) OVER (PARTITION BY product_id ORDER BY load_timestamp)
)
SELECT product_id, row_number() OVER in_time::INTEGER AS version_no, product_name, category,
       load_timestamp AS valid_from, lead(load_timestamp) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY load_timestamp)
