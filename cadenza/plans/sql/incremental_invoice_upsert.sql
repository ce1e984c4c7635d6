-- One row per invoice id: the latest recorded version (ties: greater total, then later invoice date).
SELECT invoice_id, customer_id, invoice_date, billing_address, billing_city, billing_state, billing_country,
       billing_postal_code, total, recorded_at
FROM invoice
QUALIFY ROW_NUMBER() OVER (PARTITION BY invoice_id
                           ORDER BY recorded_at DESC, total DESC NULLS LAST, invoice_date DESC) = 1
