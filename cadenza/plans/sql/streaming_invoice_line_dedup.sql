-- One row per distinct invoice line id (repeats are exact copies).
SELECT DISTINCT * FROM invoice_line
