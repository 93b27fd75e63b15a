-- Monthly value with year-to-date total.
SELECT ANOVENDA, MESVENDA, value,
       CAST(sum(value) OVER (PARTITION BY ANOVENDA ORDER BY MESVENDA) AS DECIMAL(38,5)) AS ytd_value
FROM (SELECT ANOVENDA, MESVENDA, CAST(sum(VALOR) AS DECIMAL(38,5)) AS value FROM ({{_sales_fact_rows}}) f
      GROUP BY ANOVENDA, MESVENDA) a
