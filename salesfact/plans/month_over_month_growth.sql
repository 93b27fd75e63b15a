-- Each rep's value against the previous calendar month.
WITH m AS (SELECT CodVendedor, ANOVENDA, MESVENDA, ANOVENDA * 12 + MESVENDA - 1 AS mi,
                  CAST(sum(VALOR) AS DECIMAL(38,5)) AS value
           FROM ({{_sales_fact_rows}}) f GROUP BY CodVendedor, ANOVENDA, MESVENDA)
SELECT a.CodVendedor, a.ANOVENDA, a.MESVENDA, a.value, b.value AS prev_value,
       CAST(a.value - b.value AS DOUBLE) / nullif(CAST(b.value AS DOUBLE), 0) AS growth
FROM m a LEFT JOIN m b ON a.CodVendedor IS NOT DISTINCT FROM b.CodVendedor AND b.mi = a.mi - 1
