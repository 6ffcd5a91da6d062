-- Whole cents keep the rounding exact; DuckDB divides decimals as doubles.
SELECT *,
       (
           sign(sales_amount) * ((abs(sales_amount * 200)::HUGEINT + quantity) // (2 * quantity))
           * 0.01
       )::DECIMAL(12, 2) AS unit_price
FROM {{sales_report}}
WHERE quantity > 0
