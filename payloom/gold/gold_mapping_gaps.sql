WITH gold AS ${gold_ap_invoices},
gaps AS (
    SELECT 'RATE' AS gap_kind, currency_code AS code, * FROM gold WHERE usd_rate IS NULL
    UNION ALL
    SELECT 'ACCOUNT', gl_account, * FROM gold WHERE account_code IS NULL
    UNION ALL
    SELECT 'CHART', account_code, * FROM gold
    WHERE account_code IS NOT NULL AND account_code NOT IN (SELECT account_code FROM chart_of_accounts)
    UNION ALL
    SELECT 'COST_CENTER', cost_center, * FROM gold
    WHERE source_system = 'BAAN' AND regexp_full_match(cost_center, 'BC-[0-9A-Z]{2}')
      AND cost_center NOT IN (SELECT old_cost_center FROM cost_center_map)
    UNION ALL
    SELECT 'TERMS', payment_terms, * FROM gold WHERE coalesce(standard_terms, '') NOT IN ('NET30', 'NET60')
)
SELECT gap_kind, source_system, code, count(*) AS invoice_count,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
FROM gaps
GROUP BY ALL
