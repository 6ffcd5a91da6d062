-- Every line but the first of its file, split into fields.
SELECT folder, file_name, line_no, line_text,
       max(arrived_at) OVER file AS arrival,
       [nullif(nullif(field, ''), 'NULL') FOR field IN string_split(line_text, ',')] AS fields
FROM feed_lines
WINDOW file AS (PARTITION BY folder, file_name)
QUALIFY line_no > min(line_no) OVER file
