-- Monthly commission per rep group, unmapped reps in a NULL group.
SELECT CAST(year(c.DATA) AS INTEGER) AS year, CAST(month(c.DATA) AS INTEGER) AS month, m.COD_GRUPO,
       CAST(sum(c.VALORCOMISSAO) AS DECIMAL(25,2)) AS amount, count(DISTINCT c.CODVENDEDOR) AS reps
FROM commissions c LEFT JOIN rep_group_map m ON c.CODVENDEDOR = m.CODVENDEDOR
GROUP BY ALL
