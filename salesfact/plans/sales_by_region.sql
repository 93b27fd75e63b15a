-- Yearly sales per normalised state and city.
SELECT ANOVENDA, upper(trim(UF)) AS UF, Cidade, CAST(sum(VALOR) AS DECIMAL(38,5)) AS value,
       count(DISTINCT NroVenda) AS invoices, count(DISTINCT CodCliente) AS customers
FROM ({{_sales_fact_rows}}) f GROUP BY ANOVENDA, upper(trim(UF)), Cidade
