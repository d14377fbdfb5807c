SELECT source_system, gap_start, gap_end,
       date_diff('microsecond', gap_start, gap_end) // 1000000 AS gap_seconds, rows_after_gap
FROM (
    SELECT source_system, lag(loaded_at) OVER (PARTITION BY source_system ORDER BY loaded_at) AS gap_start,
           loaded_at AS gap_end, count(*) AS rows_after_gap
    FROM ${bronze_history}
    GROUP BY source_system, loaded_at
)
WHERE gap_end > gap_start + to_hours(if(source_system = 'BAAN', 36, 2))
