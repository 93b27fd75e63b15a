-- Value, cost and margin per product over the whole history.
WITH s AS (SELECT CODPRODUTO, CAST(sum(VALOR) AS DECIMAL(38,5)) AS value FROM ({{_sales_fact_rows}}) f GROUP BY ALL),
     c AS (SELECT CODPRODUTO, CASE WHEN count(cost) > 0 THEN CAST(sum(cost) AS DECIMAL(38,5)) END AS cost
           FROM ({{cost_of_goods}}) g GROUP BY ALL)
SELECT s.CODPRODUTO, s.value, c.cost, CAST(s.value - c.cost AS DECIMAL(38,5)) AS margin,
       CAST(100 * (s.value - c.cost) AS DOUBLE) / nullif(CAST(s.value AS DOUBLE), 0) AS margin_pct
FROM s JOIN c ON s.CODPRODUTO IS NOT DISTINCT FROM c.CODPRODUTO
