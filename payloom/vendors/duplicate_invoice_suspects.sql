WITH bills AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no
    FROM ${silver_with_name_keys}
    WHERE name_key != '' AND invoice_amount > 0 AND invoice_number IS NOT NULL
)
SELECT * EXCLUDE (row_no)
FROM (
    SELECT bill.row_no, bill.source_system, bill.invoice_id, bill.invoice_number, name_key, bill.invoice_date,
           invoice_amount, currency_code, count(*) AS match_count,
           count(*) FILTER (twin.source_system != bill.source_system) AS other_source_count
    FROM bills AS bill JOIN bills AS twin USING (name_key, currency_code, invoice_amount)
    WHERE abs(bill.invoice_date - twin.invoice_date) <= 7
      AND (twin.source_system != bill.source_system OR twin.invoice_number != bill.invoice_number)
    GROUP BY ALL
)
