SELECT * REPLACE (
    if(source_system IN ('BAAN', 'WORKDAY') AND payment_terms IN ('N30', 'N60', 'Net 30', 'Net 60'),
       'NET' || right(payment_terms, 2), payment_terms) AS payment_terms)
FROM ${silver_ap_invoices}
