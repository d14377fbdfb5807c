WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (source_identifier, document_kind, loaded_at))::VARCHAR FROM ${bronze_history})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source_system))))
)
SELECT source_system, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (replace(text, ' ', '') = '') AS blank_count,
       count(DISTINCT text) AS distinct_count,
       coalesce(list_max(map_values(histogram(text))), 0)::BIGINT AS top_count
FROM cells
GROUP BY source_system, column_name
