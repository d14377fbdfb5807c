SELECT source_system, 'NET' || agreed AS standard_terms,
       count(*) AS invoice_count,
       count(*) FILTER (granted < agreed) AS shorter_count,
       count(*) FILTER (granted = agreed) AS matching_count,
       count(*) FILTER (granted > agreed) AS longer_count,
       count(*) FILTER (granted < 0) AS due_before_invoice_count,
       avg(granted) AS mean_days
FROM (
    SELECT source_system, if(payment_terms LIKE '%30', 30, 60) AS agreed, due_date - invoice_date AS granted
    FROM ${silver_ap_invoices}
    WHERE payment_terms IN ('NET30', 'N30', 'Net 30', 'NET60', 'N60', 'Net 60')
)
WHERE granted IS NOT NULL
GROUP BY source_system, agreed
