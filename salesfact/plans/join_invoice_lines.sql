-- Headers with their lines; line-less headers once.
SELECT h.NF01SEQUENCIA, l.NF02SEQUENCIA, l.PACODIGO
FROM invoice_headers h LEFT JOIN invoice_lines l ON h.NF01SEQUENCIA = l.NF01SEQUENCIA
