SELECT source_system, payment_terms, count(*) AS row_count,
       coalesce(CASE source_system WHEN 'SAP' THEN payment_terms IN ('NET30', 'NET60')
                                   WHEN 'WORKDAY' THEN payment_terms IN ('Net 30', 'Net 60')
                                   ELSE payment_terms IN ('N30', 'N60')
                END, false) AS is_expected
FROM ${silver_ap_invoices}
GROUP BY source_system, payment_terms
