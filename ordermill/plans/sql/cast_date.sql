SELECT *, {{parse_date(raw_text)}} AS read_as FROM {{raw_values}} WHERE field_name = 'order_date'
