WITH RECURSIVE lineage (account, above) AS (
    SELECT account_code, account_code FROM chart_of_accounts
    UNION
    SELECT account, parent_code
    FROM lineage JOIN chart_of_accounts ON above = account_code
    WHERE parent_code IN (SELECT account_code FROM chart_of_accounts)
),
spend AS (
    SELECT above AS account_code, sum(amount_usd) FILTER (account = above) AS own_usd,
           sum(amount_usd) AS total_usd, count(*) AS invoice_count
    FROM lineage JOIN ${gold_ap_invoices} AS gold ON account = gold.account_code
    GROUP BY above
)
SELECT account_code, account_name,
       (SELECT count(*) - 1 FROM lineage WHERE account = account_code)::INT AS depth,
       coalesce(own_usd, 0) AS own_usd, coalesce(total_usd, 0) AS total_usd,
       coalesce(invoice_count, 0) AS invoice_count
FROM chart_of_accounts LEFT JOIN spend USING (account_code)
