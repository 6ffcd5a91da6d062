WITH priced AS {{priced_orders}},
usual AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
    FROM priced
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT order_id, product_id, quantity, sales_amount, unit_price, usual_price,
       if(unit_price > 3 * usual_price, 'high', 'low') AS direction
FROM priced
JOIN usual USING (product_id)
WHERE unit_price > 3 * usual_price OR 3 * unit_price < usual_price
