-- Raw (header, line) rows by the first rule that drops them.
WITH j AS (
  SELECT h.NF01SEQUENCIA AS hkey, l.NF01SEQUENCIA AS lkey, h.CLIENCODIGO, h.NF01VENDAORCA, l.NF02MARCAFIM,
         c.CLIENCODIGO AS known
  FROM invoice_headers h
  LEFT JOIN (SELECT DISTINCT CLIENCODIGO FROM erp_customers) c ON h.CLIENCODIGO = c.CLIENCODIGO
  FULL OUTER JOIN invoice_lines l ON h.NF01SEQUENCIA = l.NF01SEQUENCIA)
SELECT reason, count(*) AS rows, count(DISTINCT coalesce(hkey, lkey)) AS invoices FROM (
  SELECT *, CASE WHEN hkey IS NULL THEN 'orphan'
                 WHEN known IS NULL THEN 'unknown_customer'
                 WHEN NF01VENDAORCA IS NULL OR lower(strip_accents(rtrim(NF01VENDAORCA))) = 'condicional fechado' THEN 'excluded_type'
                 WHEN NF02MARCAFIM IS NOT NULL AND lower(strip_accents(rtrim(NF02MARCAFIM))) <> 'nao' THEN 'closed_line'
                 ELSE 'kept' END AS reason FROM j) t
GROUP BY reason
