-- Monthly units, value and invoices per product.
SELECT ANOVENDA, MESVENDA, CODPRODUTO, any_value(DESCPRODUTO) AS DESCPRODUTO,
       CAST(sum(UNI) AS DECIMAL(38,3)) AS units, CAST(sum(VALOR) AS DECIMAL(38,5)) AS value,
       count(DISTINCT NroVenda) AS invoices
FROM ({{_sales_fact_rows}}) f GROUP BY ANOVENDA, MESVENDA, CODPRODUTO
