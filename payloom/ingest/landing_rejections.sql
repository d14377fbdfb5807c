SELECT source_system, delivery, coalesce(line_no, record_id) AS position, judged.arrived_at, reason,
       coalesce(raw_line, payload) AS raw_text
FROM ${judged_deliveries} AS judged
LEFT JOIN baan_extract_lines USING (file_name, line_no)
LEFT JOIN (SELECT DISTINCT record_id, payload FROM hourly_batch_records) USING (record_id)
WHERE verdict IN ('malformed', 'invalid')
