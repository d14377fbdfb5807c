-- Every Bronze row with the rate in force on its invoice date, and its amount in US dollars.
SELECT *, round(invoice_amount::DECIMAL(26, 2) * usd_rate, 2)::DECIMAL(38, 2) AS amount_usd
FROM (
    SELECT history.*, if(history.currency_code = 'USD', 1, (
               SELECT arg_max(rates.usd_rate, rates.rate_date)
               FROM fx_rates AS rates
               WHERE rates.currency_code = history.currency_code AND rates.rate_date <= history.invoice_date
           ))::DECIMAL(12, 6) AS usd_rate
    FROM ${ranked_history} AS history
)
