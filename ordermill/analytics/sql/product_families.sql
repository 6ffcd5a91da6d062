WITH RECURSIVE links AS (
    SELECT unnest([product_id, next_product_id]) AS product_id,
           unnest([next_product_id, product_id]) AS neighbour
    FROM {{next_product_purchases}}
    WHERE position = 1 AND transitions >= 2
),
reached (product_id, origin) AS (
    SELECT product_id, product_id FROM dim_product
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE origin < neighbour
),
members AS (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY ALL),
sold AS (SELECT product_id, sum(sales_amount) AS revenue FROM {{sales_report}} GROUP BY ALL),
families AS (
    SELECT family_id, count(*) AS family_size,
           coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS family_revenue
    FROM members
    LEFT JOIN sold USING (product_id)
    GROUP BY ALL
)
SELECT product_id, family_id, family_size, family_revenue
FROM dim_product
JOIN members USING (product_id)
JOIN families USING (family_id)
