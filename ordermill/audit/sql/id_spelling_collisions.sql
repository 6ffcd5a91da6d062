SELECT entity, {{parse_integer(raw_text)}} AS parsed_id, count(DISTINCT raw_text) AS spellings,
       count(*) AS row_count, min(raw_text) AS first_spelling, max(raw_text) AS last_spelling
FROM {{raw_values}}
WHERE field_name = lower(rtrim(entity, 'S')) || '_id' AND parsed_id IS NOT NULL
GROUP BY ALL
HAVING spellings > 1
