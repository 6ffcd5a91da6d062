SELECT source_table, reject_reason, count(*) AS rejected_count
FROM rejected_records
GROUP BY ALL
ORDER BY ALL
