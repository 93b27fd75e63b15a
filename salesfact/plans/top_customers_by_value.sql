-- Ten best customers by yearly value.
SELECT ANOVENDA, CAST(rnk AS INTEGER) AS rnk, CodCliente, value FROM (
  SELECT ANOVENDA, CodCliente, value,
         row_number() OVER (PARTITION BY ANOVENDA ORDER BY value DESC, CodCliente) AS rnk
  FROM (SELECT ANOVENDA, CodCliente, CAST(sum(VALOR) AS DECIMAL(38,5)) AS value FROM ({{_sales_fact_rows}}) f
        GROUP BY ANOVENDA, CodCliente) a) r
WHERE rnk <= 10
