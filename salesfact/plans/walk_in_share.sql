-- Walk-in share of monthly value.
SELECT ANOVENDA, MESVENDA, value, walk_in_value,
       CAST(walk_in_value AS DOUBLE) / nullif(CAST(value AS DOUBLE), 0) AS share
FROM (SELECT ANOVENDA, MESVENDA, CAST(sum(VALOR) AS DECIMAL(38,5)) AS value,
             CAST(sum(CASE WHEN CodCliente = 1 THEN VALOR ELSE 0 END) AS DECIMAL(38,5)) AS walk_in_value
      FROM ({{_sales_fact_rows}}) f GROUP BY ANOVENDA, MESVENDA) a
