-- Monthly units and value per rep group.
SELECT f.ANOVENDA, f.MESVENDA, m.COD_GRUPO, m.DESC_GRUPO, any_value(g.GRUPO) AS GRUPO,
       CAST(sum(UNI) AS DECIMAL(38,3)) AS units, CAST(sum(VALOR) AS DECIMAL(38,5)) AS value
FROM ({{_sales_fact_rows}}) f LEFT JOIN rep_group_map m ON f.CodVendedor = m.CODVENDEDOR
LEFT JOIN rep_groups g ON m.COD_GRUPO = g.CODGRUPO
GROUP BY f.ANOVENDA, f.MESVENDA, m.COD_GRUPO, m.DESC_GRUPO
