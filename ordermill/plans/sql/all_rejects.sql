SELECT entity || '_RAW' AS source_table, raw_data,
       'INVALID ' || rtrim(entity, 'S') || ' DATA' AS reject_reason
FROM {{classified_rows}}
WHERE verdict = 'rejected'
