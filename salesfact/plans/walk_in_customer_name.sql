-- Typed name for walk-in sales, registered name otherwise.
SELECT h.NF01SEQUENCIA, h.CLIENCODIGO,
       CASE WHEN h.CLIENCODIGO = 1 AND coalesce(rtrim(h.NF01CLINOME, ' '), '') <> '' THEN h.NF01CLINOME
            ELSE c.CLIENNOME END AS NomeCliente
FROM invoice_headers h LEFT JOIN erp_customers c ON h.CLIENCODIGO = c.CLIENCODIGO
