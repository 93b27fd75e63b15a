-- Monthly sales per header rep.
SELECT ANOVENDA, MESVENDA, CodVendedor, count(DISTINCT NroVenda) AS invoices,
       CAST(sum(UNI) AS DECIMAL(38,3)) AS units, CAST(sum(VALOR) AS DECIMAL(38,5)) AS value,
       sum(ValorFrete) AS freight, CAST(sum(ValorICMSST + ValorIPI) AS DECIMAL(38,2)) AS taxes
FROM ({{_sales_fact_rows}}) f GROUP BY ANOVENDA, MESVENDA, CodVendedor
