WITH history AS MATERIALIZED (
    SELECT *, CASE WHEN loaded_at < TIMESTAMP '2025-03-31 23:00:00' THEN 0
                   WHEN loaded_at < TIMESTAMP '2025-04-01 01:00:00' THEN 1
                   WHEN loaded_at < TIMESTAMP '2025-04-01 03:00:00' THEN 2
                   ELSE 3
              END AS taken_in
    FROM ${converted_history}
),
entries AS (SELECT unnest([0, 1, 2, 3]) AS refresh_no, source_system FROM ${source_systems}),
held AS (
    SELECT refresh_no, source_system, taken_in, amount_usd
    FROM entries JOIN history USING (source_system)
    WHERE taken_in <= refresh_no
    QUALIFY place = min(place) OVER (PARTITION BY refresh_no, source_system, invoice_number)
),
figures AS (
    SELECT refresh_no, source_system, count(*) FILTER (taken_in = refresh_no) AS rows_added,
           count(taken_in) AS row_count, coalesce(sum(amount_usd), 0) AS total_usd
    FROM entries LEFT JOIN held USING (refresh_no, source_system)
    GROUP BY refresh_no, source_system
)
SELECT refresh_no, source_system, rows_added,
       lag(row_count, 1, 0) OVER (PARTITION BY source_system ORDER BY refresh_no) + rows_added - row_count
           AS rows_removed,
       row_count, total_usd
FROM figures
