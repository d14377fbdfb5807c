SELECT source_system, row_count, with_order / row_count AS po_fill_rate,
       with_description / row_count AS description_fill_rate, expected_percent / 100 AS expected_po_rate,
       abs(100 * with_order - expected_percent * row_count) <= 5 * row_count AS passed
FROM (
    SELECT source_system, count(*) AS row_count,
           count(*) FILTER (replace(po_number, ' ', '') != '') AS with_order,
           count(*) FILTER (replace(line_description, ' ', '') != '') AS with_description,
           CASE source_system WHEN 'BAAN' THEN 85 WHEN 'WORKDAY' THEN 90 END AS expected_percent
    FROM ${silver_ap_invoices}
    GROUP BY source_system
)
