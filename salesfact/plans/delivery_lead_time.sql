-- Days from sale to delivery per month.
WITH d AS (SELECT CAST(year(NF01DATA) AS INTEGER) AS year, CAST(month(NF01DATA) AS INTEGER) AS month,
                  CAST(NF01ENTREGA - NF01DATA AS INTEGER) AS days
           FROM (SELECT h.* FROM invoice_headers h JOIN erp_customers c ON h.CLIENCODIGO = c.CLIENCODIGO
   WHERE lower(strip_accents(rtrim(h.NF01VENDAORCA))) <> 'condicional fechado') k WHERE NF01ENTREGA IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY days) AS rn,
                  count(*) OVER (PARTITION BY year, month) AS n FROM d)
SELECT year, month, count(*) AS invoices, min(days) AS min_days, max(days) AS max_days,
       avg(days) AS avg_days, CAST(min(CASE WHEN rn = (n + 1) // 2 THEN days END) AS INTEGER) AS median_days,
       count(*) FILTER (WHERE days < 0) AS early
FROM r GROUP BY year, month
