-- Yearly change in value per product, by volume, price and range.
WITH y AS (SELECT CODPRODUTO, ANOVENDA, sum(VALOR) AS v, sum(UNI) AS u FROM ({{_sales_fact_rows}}) f GROUP BY ALL),
years AS (SELECT CAST(range AS INT) AS ANOVENDA FROM range((SELECT min(ANOVENDA) + 1 FROM y), (SELECT max(ANOVENDA) + 1 FROM y))),
p AS (SELECT k.CODPRODUTO, years.ANOVENDA, coalesce(a.v, 0) AS v, coalesce(b.v, 0) AS pv, coalesce(a.u, 0) AS u, coalesce(b.u, 0) AS pu
      FROM (SELECT DISTINCT CODPRODUTO FROM y) k CROSS JOIN years
      LEFT JOIN y a ON a.CODPRODUTO IS NOT DISTINCT FROM k.CODPRODUTO AND a.ANOVENDA = years.ANOVENDA
      LEFT JOIN y b ON b.CODPRODUTO IS NOT DISTINCT FROM k.CODPRODUTO AND b.ANOVENDA = years.ANOVENDA - 1
      WHERE a.v IS NOT NULL OR b.v IS NOT NULL),
e AS (SELECT *, u > 0 AND pu > 0 AS both_years, CAST(v - pv AS DOUBLE) AS change,
             CAST(u - pu AS DOUBLE) * CAST(pv AS DOUBLE) / nullif(CAST(pu AS DOUBLE), 0) AS volume FROM p)
SELECT CODPRODUTO, ANOVENDA, CAST(v AS DECIMAL(38,5)) AS value, CAST(pv AS DECIMAL(38,5)) AS prev_value,
       CAST(u AS DECIMAL(38,3)) AS units, CAST(pu AS DECIMAL(38,3)) AS prev_units,
       round(CASE WHEN both_years THEN volume ELSE 0 END, 5) AS volume_effect,
       round(CASE WHEN both_years THEN change - volume ELSE 0 END, 5) AS price_effect,
       round(CASE WHEN both_years THEN 0 ELSE change END, 5) AS range_effect
FROM e
