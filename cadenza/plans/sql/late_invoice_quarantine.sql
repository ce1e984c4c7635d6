-- Invoices recorded more than 7 days after, or before, the order, with the delay in hours.
SELECT invoice_id, invoice_date, recorded_at,
       (epoch_us(recorded_at) - epoch_us(invoice_date)) / 3.6e9 AS delay_hours
FROM invoice
WHERE recorded_at - invoice_date > INTERVAL 7 DAY OR recorded_at < invoice_date
