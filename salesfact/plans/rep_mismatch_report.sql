-- Lines whose rep differs from the header's, per month.
SELECT CAST(year(h.NF01DATA) AS INTEGER) AS year, CAST(month(h.NF01DATA) AS INTEGER) AS month,
       h.REPRCODIGO AS header_rep, l.REPRCODIGO AS line_rep, count(*) AS lines
FROM invoice_lines l JOIN invoice_headers h ON l.NF01SEQUENCIA = h.NF01SEQUENCIA
WHERE h.REPRCODIGO IS DISTINCT FROM l.REPRCODIGO
GROUP BY ALL
