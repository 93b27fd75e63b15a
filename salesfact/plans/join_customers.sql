-- Headers of registered customers.
SELECT h.NF01SEQUENCIA, h.CLIENCODIGO, c.CLIENNOME, c.CLIENUF
FROM invoice_headers h JOIN erp_customers c ON h.CLIENCODIGO = c.CLIENCODIGO
