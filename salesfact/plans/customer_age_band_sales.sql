-- Yearly customers and value by age band at the sale.
WITH t AS (
  SELECT *, year(DataVenda) - year(NascimentoCliente)
            - CASE WHEN month(DataVenda) < month(NascimentoCliente)
                     OR (month(DataVenda) = month(NascimentoCliente) AND day(DataVenda) < day(NascimentoCliente))
                   THEN 1 ELSE 0 END AS age
  FROM ({{_sales_fact_rows}}) f)
SELECT ANOVENDA,
       CASE WHEN NascimentoCliente IS NULL OR NascimentoCliente < DATE '1901-01-01' OR NascimentoCliente > DataVenda
              THEN 'unknown'
            WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS band,
       count(DISTINCT CodCliente) AS customers, CAST(sum(VALOR) AS DECIMAL(38,5)) AS value
FROM t GROUP BY ALL
