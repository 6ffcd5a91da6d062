WITH RECURSIVE edges AS MATERIALIZED {{product_transitions}},
nodes AS MATERIALIZED (
    SELECT product_id, count(*) OVER () AS n,
           (SELECT coalesce(sum(transitions), 0) FROM edges WHERE next_product_id = p.product_id)
               ::BIGINT AS transitions_in,
           (SELECT coalesce(sum(transitions), 0) FROM edges WHERE edges.product_id = p.product_id)
               ::BIGINT AS transitions_out
    FROM (SELECT DISTINCT product_id FROM dim_product) AS p
),
ranks (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, ranks.product_id,
           0.15 / n
               + 0.85 * (coalesce(received, 0) + sum(if(transitions_out = 0, score, 0)) OVER () / n)
    FROM ranks
    JOIN nodes USING (product_id)
    LEFT JOIN (
        SELECT next_product_id, sum(score * transitions / transitions_out) AS received
        FROM ranks JOIN edges USING (product_id) JOIN nodes USING (product_id)
        GROUP BY ALL
    ) ON next_product_id = ranks.product_id
    WHERE iteration < 20
)
SELECT product_id, transitions_in, transitions_out, score
FROM ranks
JOIN nodes USING (product_id)
WHERE iteration = 20
