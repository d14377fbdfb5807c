SELECT source_system, column_name, count(*) AS row_count,
       count(*) FILTER (is_null) AS null_count, NOT bool_or(is_null) AS passed
FROM (
    UNPIVOT (
        SELECT source_system,
               COLUMNS(* EXCLUDE (source_system, source_identifier, po_number, line_description)) IS NULL
        FROM ${silver_ap_invoices_traceable}
    ) ON COLUMNS(* EXCLUDE (source_system)) INTO NAME column_name VALUE is_null
)
GROUP BY ALL
