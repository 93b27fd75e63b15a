-- Monthly gross margin per rep group; sales without a unit cost set apart.
SELECT ANOVENDA, MESVENDA, COD_GRUPO, GRUPO, value, unpriced_value, cost,
       CAST(value - unpriced_value - cost AS DECIMAL(38,5)) AS margin,
       CASE WHEN value <> unpriced_value
            THEN 100 * CAST(value - unpriced_value - cost AS DOUBLE) / CAST(value - unpriced_value AS DOUBLE) END AS margin_pct
FROM (SELECT f.ANOVENDA, f.MESVENDA, m.COD_GRUPO, any_value(g.GRUPO) AS GRUPO,
             CAST(sum(VALOR) AS DECIMAL(38,5)) AS value,
             CAST(coalesce(sum(VALOR) FILTER (c.unit_cost IS NULL), 0) AS DECIMAL(38,5)) AS unpriced_value,
             CAST(sum(CAST(UNI AS DECIMAL(18,3)) * CAST(c.unit_cost AS DECIMAL(18,5))) AS DECIMAL(38,5)) AS cost
      FROM ({{_sales_fact_rows}}) f
      LEFT JOIN (SELECT CODPRODUTO AS code, unit_cost FROM ({{product_cost_parse}}) x WHERE valid) c ON f.CODPRODUTO = c.code
      LEFT JOIN rep_group_map m ON f.CodVendedor = m.CODVENDEDOR
      LEFT JOIN rep_groups g ON m.COD_GRUPO = g.CODGRUPO
      GROUP BY f.ANOVENDA, f.MESVENDA, m.COD_GRUPO) s
