-- Commission against sales value per rep and month.
WITH s AS (SELECT CodVendedor AS rep, ANOVENDA AS year, MESVENDA AS month, CAST(sum(VALOR) AS DECIMAL(38,5)) AS sales_value
           FROM ({{_sales_fact_rows}}) f GROUP BY ALL),
     c AS (SELECT CODVENDEDOR AS rep, year, month, amount AS commission FROM ({{commissions_by_rep}}) x)
SELECT coalesce(s.rep, c.rep) AS rep, CAST(coalesce(s.year, c.year) AS INTEGER) AS year,
       CAST(coalesce(s.month, c.month) AS INTEGER) AS month, s.sales_value, c.commission,
       CAST(c.commission AS DOUBLE) / nullif(CAST(s.sales_value AS DOUBLE), 0) AS rate
FROM s FULL OUTER JOIN c ON s.rep IS NOT DISTINCT FROM c.rep AND s.year = c.year AND s.month = c.month
