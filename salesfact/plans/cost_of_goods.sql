-- Units times unit cost per product and month.
SELECT u.ANOVENDA, u.MESVENDA, u.CODPRODUTO, u.units, pc.unit_cost,
       CAST(u.units * pc.unit_cost AS DECIMAL(38,5)) AS cost,
       CAST(CASE WHEN pc.unit_cost IS NULL THEN u.units ELSE 0 END AS DECIMAL(38,3)) AS unpriced_units
FROM (SELECT ANOVENDA, MESVENDA, CODPRODUTO, CAST(sum(UNI) AS DECIMAL(38,3)) AS units FROM ({{_sales_fact_rows}}) f GROUP BY ALL) u
LEFT JOIN (SELECT CODPRODUTO AS code, unit_cost FROM ({{product_cost_parse}}) x WHERE valid) pc ON u.CODPRODUTO = pc.code
