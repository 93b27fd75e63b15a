-- Yearly value and invoices per payment terms, with share of the year.
SELECT ANOVENDA, CodCondPagto, invoices, value,
       CAST(value AS DOUBLE) / nullif(CAST(sum(value) OVER (PARTITION BY ANOVENDA) AS DOUBLE), 0) AS share
FROM (SELECT ANOVENDA, CodCondPagto, count(DISTINCT NroVenda) AS invoices,
             CAST(sum(VALOR) AS DECIMAL(38,5)) AS value
      FROM ({{_sales_fact_rows}}) f GROUP BY ANOVENDA, CodCondPagto) a
