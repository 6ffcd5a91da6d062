WITH items AS (SELECT DISTINCT customer_id, order_date, category FROM {{sales_report}}),
counted AS (SELECT *, count(*) OVER (PARTITION BY category) AS holding FROM items)
SELECT one.category, other.category AS other_category, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT (customer_id, order_date)) FROM items) AS support,
       count(*) / one.holding AS confidence,
       confidence / (other.holding / (SELECT count(DISTINCT (customer_id, order_date)) FROM items))
           AS lift
FROM counted AS one
JOIN counted AS other USING (customer_id, order_date)
WHERE one.category <> other.category
GROUP BY one.category, other.category, one.holding, other.holding
