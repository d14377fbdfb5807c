SELECT wd_tenant_id AS tenant_id, wd_currency AS currency_code, count(*) AS row_count,
       coalesce(sum(wd_amount), 0) AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY wd_tenant_id) AS share,
       coalesce((wd_tenant_id = 'WD-T1' AND wd_currency = 'USD')
                OR (wd_tenant_id = 'WD-T2' AND wd_currency IN ('GBP', 'EUR')), false) AS is_expected
FROM bronze_workday_ap_invoices
GROUP BY wd_tenant_id, wd_currency
