-- Returned goods against goods sold per month, counted headers only.
SELECT CAST(year(NF01DATA) AS INTEGER) AS year, CAST(month(NF01DATA) AS INTEGER) AS month, count(*) AS invoices,
       count(*) FILTER (WHERE NF01TOTMERCDEVOLVIDAS > 0) AS returning_invoices,
       CAST(sum(coalesce(NF01TOTMERCDEVOLVIDAS, 0)) AS DECIMAL(25,2)) AS returned_value,
       CAST(sum(coalesce(NF01QTDEMERCDEVOLVIDAS, 0)) AS DECIMAL(22,3)) AS returned_qty,
       CAST(sum(coalesce(NF01PRODUTOSPEDIDO, 0)) AS DECIMAL(25,2)) AS goods
FROM (SELECT h.* FROM invoice_headers h JOIN erp_customers c ON h.CLIENCODIGO = c.CLIENCODIGO
   WHERE lower(strip_accents(rtrim(h.NF01VENDAORCA))) <> 'condicional fechado') k GROUP BY ALL
