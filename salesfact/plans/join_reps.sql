-- Lines of existing headers: header rep code, line rep and the line rep's name.
SELECT l.NF01SEQUENCIA, l.NF02SEQUENCIA, h.REPRCODIGO AS CodVendedor, l.REPRCODIGO AS line_rep,
       r.REPRNOME AS NOMEVENDEDOR
FROM invoice_lines l JOIN invoice_headers h ON l.NF01SEQUENCIA = h.NF01SEQUENCIA
LEFT JOIN sales_reps r ON l.REPRCODIGO = r.REPRCODIGO
