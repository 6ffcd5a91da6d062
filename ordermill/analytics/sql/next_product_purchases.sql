SELECT product_id,
       row_number() OVER (
           PARTITION BY product_id ORDER BY transitions DESC, next_product_id
       )::INTEGER AS position,
       next_product_id, transitions,
       transitions / sum(transitions) OVER (PARTITION BY product_id) AS share
FROM {{product_transitions}}
QUALIFY position <= 3
