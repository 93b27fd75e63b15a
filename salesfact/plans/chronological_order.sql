-- Position of each kept line by sale date, invoice and line number.
SELECT CAST(row_number() OVER (ORDER BY DataVenda NULLS FIRST, NroVenda NULLS FIRST, line_no NULLS FIRST) AS BIGINT) AS seq,
       DataVenda, NroVenda, line_no
FROM ({{_sales_fact_rows}}) f
