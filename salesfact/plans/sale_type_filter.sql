-- Invoices of a counted sale type.
SELECT NF01SEQUENCIA, NF01VENDAORCA FROM invoice_headers
WHERE lower(strip_accents(rtrim(NF01VENDAORCA))) <> 'condicional fechado'
