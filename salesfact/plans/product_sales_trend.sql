-- Least-squares line through each product's 36 monthly unit totals.
WITH p AS (SELECT DISTINCT CODPRODUTO FROM ({{_sales_fact_rows}}) f WHERE CODPRODUTO IS NOT NULL),
     m AS (SELECT CODPRODUTO, (ANOVENDA - 2022) * 12 + MESVENDA - 1 AS t, sum(UNI) AS y FROM ({{_sales_fact_rows}}) f
           WHERE CODPRODUTO IS NOT NULL GROUP BY ALL),
     s AS (SELECT p.CODPRODUTO, r.t, CAST(coalesce(m.y, 0) AS DOUBLE) AS y
           FROM p CROSS JOIN range(36) r(t) LEFT JOIN m ON m.CODPRODUTO = p.CODPRODUTO AND m.t = r.t)
SELECT CODPRODUTO, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
       CASE WHEN var_pop(y) > 1e-9 THEN regr_r2(y, t) END AS r2
FROM s GROUP BY CODPRODUTO
