SELECT *, coalesce(lag_seconds > limit_seconds, true) AS is_stale
FROM (
    SELECT source_system, max(loaded_at) AS last_loaded_at, max(created_at) AS last_created_at,
           date_diff('microsecond', max(loaded_at), max(max(loaded_at)) OVER ()) // 1000000 AS lag_seconds,
           (CASE source_system WHEN 'SAP' THEN 900 WHEN 'BAAN' THEN 86400 ELSE 3600 END)::BIGINT AS limit_seconds
    FROM ${source_systems} LEFT JOIN ${bronze_history} USING (source_system)
    GROUP BY source_system
)
