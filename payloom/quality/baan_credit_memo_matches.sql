WITH baan AS MATERIALIZED (SELECT * FROM ${silver_ap_invoices} WHERE source_system = 'BAAN')
SELECT memo.invoice_number AS memo_number, memo.vendor_id, memo.currency_code,
       memo.invoice_date AS memo_date, memo.invoice_amount AS memo_amount,
       bill.invoice_number, bill.invoice_date, bill.invoice_amount
FROM baan AS memo
LEFT JOIN baan AS bill
       ON bill.vendor_id = memo.vendor_id AND bill.currency_code = memo.currency_code
      AND bill.po_number = memo.po_number AND replace(bill.po_number, ' ', '') != ''
      AND bill.invoice_date <= memo.invoice_date AND bill.invoice_amount >= -memo.invoice_amount
WHERE memo.invoice_amount < 0
QUALIFY row_number() OVER (
    PARTITION BY memo.invoice_number
    ORDER BY bill.invoice_date DESC, bill.invoice_amount, bill.invoice_number DESC NULLS LAST) = 1
