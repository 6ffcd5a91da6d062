SELECT entity, file_name, count(DISTINCT load_timestamp) AS landings,
       min(load_timestamp) AS first_load_time, max(load_timestamp) AS last_load_time,
       count(*) FILTER (is_first) AS rows_kept, count(*) FILTER (NOT is_first) AS rows_removed
FROM (
    SELECT *, load_timestamp = min(load_timestamp) OVER (PARTITION BY entity, file_name) AS is_first
    FROM {{classified_rows}}
)
GROUP BY entity, file_name
HAVING landings > 1
