SELECT CASE grouping(currency_code, source_system) WHEN 0 THEN 'DETAIL' WHEN 1 THEN 'CURRENCY' ELSE 'TOTAL' END
           AS rollup_level,
       currency_code, source_system,
       count(*) AS invoice_count,
       count(*) - count(usd_rate) AS no_rate_count,
       if(grouping(currency_code) = 0, coalesce(sum(invoice_amount), 0), NULL) AS total_amount,
       coalesce(sum(amount_usd), 0) AS total_usd
FROM ${gold_ap_invoices}
GROUP BY ROLLUP (currency_code, source_system)
