SELECT source_system, currency_code, count(*) AS row_count,
       coalesce(currency_code IN ('EUR', 'GBP') OR (currency_code = 'USD' AND source_system != 'BAAN'), false)
           AS is_expected
FROM ${silver_ap_invoices}
GROUP BY source_system, currency_code
