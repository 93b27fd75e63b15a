-- Registered products sold without a readable unit cost, with units, value and sale dates.
WITH f AS ({{_sales_fact_rows}}),
p AS (SELECT CODPRODUTO, any_value(DESCPRODUTO) AS DESCPRODUTO, CAST(sum(UNI) AS DECIMAL(38,3)) AS units,
             CAST(sum(VALOR) AS DECIMAL(38,5)) AS value, min(DataVenda) AS first_sale, max(DataVenda) AS last_sale
      FROM f WHERE CODPRODUTO IS NOT NULL GROUP BY CODPRODUTO)
SELECT p.CODPRODUTO, p.DESCPRODUTO, c.VALORCUSTO, p.units, p.value, p.first_sale, p.last_sale
FROM p LEFT JOIN ({{product_cost_parse}}) c ON p.CODPRODUTO = c.CODPRODUTO
WHERE NOT coalesce(c.valid, false)
