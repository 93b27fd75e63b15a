-- Raw lines without a header.
SELECT l.* FROM invoice_lines l WHERE NOT EXISTS (SELECT 1 FROM invoice_headers h WHERE h.NF01SEQUENCIA = l.NF01SEQUENCIA)
