-- Names one edit apart share a pattern with one hole, which takes one character or none.
WITH RECURSIVE holes AS (
    SELECT customer_key, region, lower(customer_name) AS name,
           unnest(range(length(lower(customer_name)) + 1)) AS hole
    FROM dim_customer
),
patterns AS (
    SELECT customer_key, region, left(name, hole) AS head,
           unnest([substring(name, hole + 1), substring(name, hole + 2)]) AS tail
    FROM holes
),
links AS MATERIALIZED (
    SELECT DISTINCT one.customer_key, other.customer_key AS neighbour
    FROM patterns AS one
    JOIN patterns AS other USING (region, head, tail)
),
reached (customer_key, origin) AS (
    SELECT customer_key, customer_key FROM dim_customer
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (customer_key) WHERE origin < neighbour
)
SELECT customer_id, customer_name, region, min(customer_id) OVER kin AS group_id,
       count(*) OVER kin AS group_size
FROM (SELECT customer_key, min(origin) AS component FROM reached GROUP BY ALL)
JOIN dim_customer USING (customer_key)
WINDOW kin AS (PARTITION BY component)
QUALIFY group_size > 1
