SELECT *, {{parse_money(raw_text)}} AS read_as FROM {{raw_values}} WHERE field_name = 'sales_amount'
