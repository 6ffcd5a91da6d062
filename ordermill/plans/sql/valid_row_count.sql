SELECT entity,
       count(*) FILTER (verdict = 'valid') AS valid_rows,
       count(*) FILTER (verdict = 'rejected') AS rejected_rows,
       count(*) FILTER (verdict = 'unaccounted') AS unaccounted_rows
FROM (VALUES ('CUSTOMERS'), ('PRODUCTS'), ('ORDERS')) AS feeds (entity)
LEFT JOIN {{classified_rows}} USING (entity)
GROUP BY entity
