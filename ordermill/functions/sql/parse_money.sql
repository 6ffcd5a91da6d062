TRY_CAST(TRY_CAST({{number_text}} AS DECIMAL(38, 2)) AS DECIMAL(12, 2))
