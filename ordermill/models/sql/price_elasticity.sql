WITH centred AS (
    SELECT category, product_id,
           ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y,
           unit_price > min(unit_price) OVER product AS price_varies
    FROM {{priced_orders}}
    WHERE unit_price > 0
    WINDOW product AS (PARTITION BY category, product_id)
)
SELECT category, count(*) AS orders, count(DISTINCT product_id) AS products,
       CASE WHEN bool_or(price_varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY category
