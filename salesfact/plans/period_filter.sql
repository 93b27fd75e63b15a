-- Invoices sold from 2023-03-01 to 2023-05-31.
SELECT NF01SEQUENCIA, NF01DATA FROM invoice_headers WHERE NF01DATA BETWEEN DATE '2023-03-01' AND DATE '2023-05-31'
