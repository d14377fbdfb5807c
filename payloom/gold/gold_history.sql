-- Every Bronze row with Gold's columns, its loaded_at, and its place among the rows that Silver chooses from.
SELECT invoice_id, invoice_number, vendor_id, vendor_name, invoice_date, due_date, invoice_amount,
       currency_code, payment_terms, po_number, line_description, gl_account, cost_center,
       approval_status, created_at, source_system,
       CASE WHEN payment_terms IN ('N30', 'Net 30') THEN 'NET30'
            WHEN payment_terms IN ('N60', 'Net 60') THEN 'NET60'
            ELSE payment_terms
       END AS standard_terms,
       usd_rate, amount_usd, amount_usd > 500000 AS is_high_value, account_code, account_name,
       coalesce(if(source_system = 'BAAN', new_cost_center, NULL), cost_center) AS unified_cost_center,
       loaded_at, place
FROM ${converted_history}
LEFT JOIN gl_account_map USING (source_system, gl_account)
LEFT JOIN chart_of_accounts USING (account_code)
LEFT JOIN cost_center_map ON cost_center = old_cost_center
