SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM {{sales_report}}
