-- invoice_line with one row per distinct whole row.
SELECT DISTINCT * FROM invoice_line
