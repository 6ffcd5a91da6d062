TRY_CAST(TRY_CAST({{number_text}} AS DECIMAL(38, 0)) AS BIGINT)
