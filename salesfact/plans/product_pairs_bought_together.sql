-- Product pairs on at least 20 baskets, with support, confidence and lift.
WITH b AS (SELECT DISTINCT NroVenda, CODPRODUTO FROM ({{_sales_fact_rows}}) f WHERE CODPRODUTO IS NOT NULL),
     n AS (SELECT count(DISTINCT NroVenda) AS n FROM b),
     one AS (SELECT CODPRODUTO, count(*) AS c FROM b GROUP BY ALL),
     two AS (SELECT x.CODPRODUTO AS product_a, y.CODPRODUTO AS product_b, count(*) AS together
             FROM b x JOIN b y ON x.NroVenda = y.NroVenda AND x.CODPRODUTO < y.CODPRODUTO GROUP BY ALL HAVING count(*) >= 20)
SELECT product_a, product_b, together, together / n AS support, together / a.c AS conf_ab, together / bb.c AS conf_ba,
       (together / n) / ((a.c / n) * (bb.c / n)) AS lift
FROM two JOIN one a ON a.CODPRODUTO = product_a JOIN one bb ON bb.CODPRODUTO = product_b, n
