SELECT source_system, raw_status, count(*) AS row_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ${ranked_history}
WHERE place = 1 AND approval_status = 'UNKNOWN'
GROUP BY ALL
