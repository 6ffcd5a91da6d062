-- The trial run that takes a row which landed at this time.
CASE WHEN :text < TIMESTAMP '2024-05-01 06:00:00' THEN 1
     WHEN :text < TIMESTAMP '2024-08-01 06:00:00' THEN 2
     ELSE 3 END
