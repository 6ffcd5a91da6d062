SELECT load_timestamp::DATE AS load_date,
       count(*) FILTER (verdict = 'valid') AS valid_rows,
       count(*) FILTER (verdict = 'rejected') AS rejected_rows,
       count(*) FILTER (verdict = 'unaccounted') AS unaccounted_rows,
       sum(if(verdict = 'valid', sales_amount, 0))::DECIMAL(22, 2) AS valid_amount
FROM {{classified_orders}}
GROUP BY load_date
