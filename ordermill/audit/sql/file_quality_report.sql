SELECT *, (row_count - valid_rows) / row_count AS bad_share,
       (row_count - valid_rows) * sum(row_count) OVER feed
           > 2 * row_count * sum(row_count - valid_rows) OVER feed AS flagged
FROM (
    SELECT entity, file_name, count(*) AS row_count,
           count(*) FILTER (verdict = 'valid') AS valid_rows,
           count(*) FILTER (verdict = 'rejected') AS rejected_rows,
           count(*) FILTER (verdict = 'unaccounted') AS unaccounted_rows
    FROM {{classified_rows}}
    GROUP BY ALL
)
WINDOW feed AS (PARTITION BY entity)
